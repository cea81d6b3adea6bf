"""Removing identical texts, those delivered earlier included.

Texts are equal when their bytes are equal after lower-casing A-Z. What has
been delivered before is kept as an index: the distinct digests are dealt to
shards by their first bytes, and each shard is a minimal perfect hash whose
slots hold the full digest, the id that stays and the number of copies. A new
digest is looked up in its shard and compared byte by byte; digests that are
not members form groups of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.words import mix
from blotter.session import checkpointed

SHARD_SIZE = 50_000
CLASSES = "digest binary, keep_id long, copies long"


class PerfectHash:
    """Maps n distinct 32-byte digests to the slots 0..n-1; other digests to a slot or to -1.

    Each level is a bit array. A digest settles at the first level where no
    other one claims its bit; the number of set bits before it is its slot.
    """

    def __init__(self, digests: np.ndarray, spread: float = 2.0):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = digests, 0
        while len(left):
            size = int(len(left) * spread) + 1
            at = self._place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            ranks = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, ranks))
            taken += int(alone.sum())
            left = left[~alone[at]]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = mix(digests[:, 1] + np.uint64(level))
        return (mix(digests[:, 0] ^ seed) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        found = np.full(len(digests), -1, np.int64)
        open_rows = np.arange(len(digests))
        for level, (alone, ranks) in enumerate(self.levels):
            at = self._place(digests[open_rows], level, len(alone))
            hit = alone[at]
            found[open_rows[hit]] = ranks[at[hit]]
            open_rows = open_rows[~hit]
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint64).reshape(-1, 4)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).to_pylist()
        digests = [hashlib.sha256((text or b"").lower()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SHA-256 of the lower-cased text (null: empty) of every row."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _digest_batches, "doc_id long, digest binary")


def digest_classes(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest id and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _sharded(classes: DataFrame, shards: int) -> DataFrame:
    return classes.withColumn("shard", F.pmod(F.conv(F.hex(F.substring("digest", 25, 4)), 16, 10).cast("long"), F.lit(shards)))


def _index_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    digests = _words(rows["digest"])
    order = np.argsort(PerfectHash(digests).slots(digests))
    return pd.DataFrame({
        "shard": [key[0]], "digests": [digests[order].tobytes()],
        "keep_ids": [rows["keep_id"].fillna(-(1 << 63)).to_numpy(np.int64)[order].tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
    })


def build_index(classes: DataFrame, shards: int) -> DataFrame:
    """The index of delivered digests: one row per shard, its slots in the order of its perfect hash."""
    return _sharded(classes, shards).groupBy("shard").applyInPandas(
        _index_shard, "shard long, digests binary, keep_ids binary, copies binary")


def _merge_shard(key: tuple, new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    lowest = -(1 << 63)
    ids = new["keep_id"].fillna(lowest).to_numpy(np.int64)
    counts = new["copies"].to_numpy(np.int64)
    digests = _words(new["digest"])
    if len(index):
        known = np.frombuffer(index["digests"][0], np.uint64).reshape(-1, 4)
        keep = np.frombuffer(index["keep_ids"][0], np.int64).copy()
        copies = np.frombuffer(index["copies"][0], np.int64).copy()
        slots = PerfectHash(known).slots(digests)
        member = (slots >= 0) & (known[slots] == digests).all(axis=1)
        at = slots[member]
        keep[at] = np.maximum(keep[at], ids[member])
        copies[at] += counts[member]
        digests = np.concatenate((known, digests[~member]))
        ids = np.concatenate((keep, ids[~member]))
        counts = np.concatenate((copies, counts[~member]))
    return pd.DataFrame({
        "digest": [row.tobytes() for row in digests],
        "keep_id": pd.Series(ids, dtype="Int64").mask(pd.Series(ids == lowest)), "copies": counts,
    })


def merge_delivery(index: DataFrame, new_classes: DataFrame, shards: int) -> DataFrame:
    """All text classes after a delivery: members of the index are updated, other digests added."""
    return _sharded(new_classes, shards).groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_merge_shard, CLASSES)


def deduplicate_deliveries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Decide for every row of two deliveries of (doc_id, digest) whether it stays.

    Of equal texts the row with the largest id stays. Rows without an id stay
    only where no equal text has one; repeated rows share one decision. Rows
    are grouped before they are dealt out, so a text with very many copies is
    one row per task. Columns: doc_id, digest, keep_id, copies, kept.
    """
    spark = earlier.sparkSession
    known = checkpointed(digest_classes(earlier), "digest-classes")
    new = checkpointed(digest_classes(later), "digest-classes")
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), (known.count() + new.count()) // SHARD_SIZE)
    index = checkpointed(build_index(known, shards), "digest-index")
    classes = merge_delivery(index, new, shards)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return earlier.unionByName(later).join(classes, "digest").withColumn("kept", kept)
