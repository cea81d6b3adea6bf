"""Compressed files of token ids, written in ascending document order and read back.

A file holds groups of coded blocks, then a directory of its documents and
their lengths, then the directory's position. See ``idcoder`` for the coding.
Tasks hold one group of ids at a time, however large their share is.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from blotter.llm.files import TaskFile, open_input
from blotter.llm.idcoder import BLOCK_IDS, GROUP_BLOCKS, decode_group, encode_group
from blotter.llm.tokens import encoder
from blotter.session import checkpointed

MAGIC = b"idblock2"
GROUP_IDS = BLOCK_IDS * GROUP_BLOCKS
GROUP_HEAD = struct.Struct("<QII")
NO_ID = -(1 << 63)
FILES = "file_no int, path string, documents long, ids long"


class IdWriter:
    """Writes documents' ids to one file."""

    def __init__(self, path: str):
        self.file = TaskFile(path)
        self.file.write(MAGIC)
        self.pending: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose ids follow one another in ``ids``."""
        self.doc_ids += [NO_ID if doc_id is None else doc_id for doc_id in doc_ids]
        self.lengths += lengths.tolist()
        self.total += len(ids)
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= GROUP_IDS:
            ids = np.concatenate(self.pending)
            full = len(ids) // GROUP_IDS * GROUP_IDS
            for first in range(0, full, GROUP_IDS):
                self._group(ids[first: first + GROUP_IDS])
            self.pending, self.waiting = [ids[full:].copy()], len(ids) - full

    def _group(self, ids: np.ndarray) -> None:
        sums, coded, frequencies = encode_group(ids)
        self.file.write(GROUP_HEAD.pack(len(ids), len(coded), len(frequencies)))
        self.file.write(frequencies + sums.tobytes() + np.array(list(map(len, coded)), "<u4").tobytes())
        self.file.write(b"".join(coded))

    def close(self) -> None:
        if self.waiting:
            self._group(np.concatenate(self.pending))
        directory = zlib.compress(np.array([self.doc_ids, self.lengths], "<i8").tobytes())
        at = self.file.size
        self.file.write(struct.pack("<QII", 0, 0, 0) + directory + struct.pack("<Q", at))
        self.file.close()


def read_ids(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Every document of one file with its ids, in the order written."""
    with open_input(path) as file:
        size = file.size()
        file.seek(size - 8)
        at = struct.unpack("<Q", file.read(8))[0]
        file.seek(at + GROUP_HEAD.size)
        directory = np.frombuffer(zlib.decompress(file.read(size - 8 - at - GROUP_HEAD.size)), "<i8").reshape(2, -1)
        file.seek(0)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        ids, used = np.zeros(0, "<u4"), 0
        for doc_id, length in directory.T.tolist():
            parts, left = [], length
            while left > len(ids) - used:
                parts.append(ids[used:])
                left -= len(ids) - used
                count, blocks, table = GROUP_HEAD.unpack(file.read(GROUP_HEAD.size))
                frequencies = file.read(table)
                sums = np.frombuffer(file.read(4 * blocks), "<u4")
                coded = [file.read(int(n)) for n in np.frombuffer(file.read(4 * blocks), "<u4")]
                ids, used = decode_group(count, frequencies, sums, coded), 0
            parts.append(ids[used: used + left])
            used += left
            yield None if doc_id == NO_ID else doc_id, np.concatenate(parts)


def write_id_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text (null: empty), append ``end_id`` and write the ids in ascending document order.

    Returns one row per file: its number in that order, path, documents and
    ids. Documents without an id come first; repeated rows are all written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, writer = TaskContext.get().partitionId(), None
        for batch in batches:
            doc_ids, done = batch.column(0).to_pylist(), 0
            for lengths, ids in encoder(tokenizer).encode_column(batch.column(1)):
                writer = writer or IdWriter(f"{folder}/part-{number:06d}.ids")
                writer.add(doc_ids[done: done + len(lengths)], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id))
                done += len(lengths)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "file_no": pa.array([number], pa.int32()), "path": [writer.file.path],
                "documents": [len(writer.doc_ids)], "ids": [writer.total]})

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(ordered.mapInArrow(write, FILES), "id-files")


def read_id_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before it) and ids (little-endian, 4 bytes each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, held, rows = row["start"], 0, []
                for doc_id, ids in read_ids(row["path"]):
                    rows.append((doc_id, start, ids.tobytes()))
                    start += len(ids)
                    held += len(ids)
                    if held > 2_000_000:
                        yield _documents(rows)
                        held, rows = 0, []
                if rows:
                    yield _documents(rows)

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return placed.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
