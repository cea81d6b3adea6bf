"""Removing repeated lines, small differences included.

Two lines are alike when at most ``edits`` byte edits turn one into the
other. Such lines have a segment in common if one of them is cut into
``edits + 1`` segments: every line indexes its own segments and looks up the
substrings that could match a segment of a line that is as long or slightly
shorter. Lines that share a segment but whose letters differ too much are never
paired. Candidates are verified with a banded edit distance that handles a
diagonal per bit and many pairs per operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.linking import link, shared_entries
from blotter.llm.memory import returns_memory
from blotter.llm.sealing import seal, unseal
from blotter.llm.words import SPACED, byte_class, mix, span_hashes, text_slices, word_spans
from blotter.session import checkpointed

NOT_BREAK = byte_class("0A")
FILTER_BITS = 25
PAIR_BYTES = 4_000_000
#: Lines to cut that are sent to every task; about 50 bytes each at most.
SENT_LINES = 1_000_000


def _long_lines(column: pa.Array, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, and start, end, row and line number of every line of at least ``least`` bytes."""
    for first, data, offsets in text_slices(column):
        starts, ends, rows = word_spans(data, offsets, NOT_BREAK)
        breaks = np.concatenate(([0], np.cumsum(~NOT_BREAK[data])))
        long = ends - starts >= least
        starts, ends, rows = starts[long], ends[long], rows[long]
        yield first, data, starts, ends, rows, breaks[starts] - breaks[offsets[rows]]


def _line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(data, starts, ends).view(np.int64)


def _word_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words between white space in each of the given lines, which are not empty."""
    inside = SPACED[data]
    begun = np.concatenate(([0, 0], np.cumsum(inside[1:] & ~inside[:-1])))  # words that begin before each byte, but for the first byte's
    return inside[starts] + begun[ends] - begun[starts + 1]


def _entries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> pa.RecordBatch:
    """Index entries (token, item, probe) of distinct lines; ``probe`` marks substrings that are only looked up."""
    keys, first = np.unique(_line_keys(data, starts, ends), return_index=True)
    starts, ends = starts[first], ends[first]
    length, parts = ends - starts, edits + 1
    spans: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]] = []
    for shorter in range(parts):
        other = length - shorter  # the length of the line whose segment is looked for
        width = other // parts
        for part in range(parts):
            size = width if part < edits else other - edits * width
            low, high = max(-part, shorter - (edits - part)), min(part, shorter + (edits - part))
            for shift in range(low, high + 1):
                begin = starts + part * width + shift
                fits = np.flatnonzero((begin >= starts) & (begin + size <= ends))
                spans.append((fits, begin[fits], (begin + size)[fits], mix((other[fits] * parts + part).astype(np.uint64)), bool(shorter or shift)))
    lines = np.concatenate([s[0] for s in spans])
    tokens = span_hashes(data, np.concatenate([s[1] for s in spans]), np.concatenate([s[2] for s in spans])) ^ np.concatenate([s[3] for s in spans])
    probe = np.repeat([s[4] for s in spans], [len(s[0]) for s in spans])
    return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(keys[lines]), pa.array(probe)], ["token", "item", "probe"])


def within_edits(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """For each pair of byte strings, whether at most ``edits`` insertions, deletions or replacements lead from one to the other.

    Bit d of the register for e errors says that d - ``edits`` more bytes of
    the left string than of the right one can be used up with e errors.
    """
    result = np.zeros(len(left), bool)
    sizes = np.array([(len(x), len(y)) for x, y in zip(left, right)], np.int64).reshape(-1, 2)
    live = np.flatnonzero(abs(sizes[:, 0] - sizes[:, 1]) <= edits)
    live = live[np.argsort(-sizes[live, 1], kind="stable")]
    if not len(live):
        return result
    widest = int(sizes[live].max()) + edits
    x, y = np.zeros((widest + edits + 1, len(live)), np.uint16), np.zeros((widest, len(live)), np.uint16)
    for column, pair in enumerate(live):
        x[edits: edits + sizes[pair, 0], column] = np.frombuffer(left[pair], np.uint8) + np.uint16(1)
        y[: sizes[pair, 1], column] = np.frombuffer(right[pair], np.uint8) + np.uint16(1)
    band = (1 << (2 * edits + 1)) - 1
    state = [np.full(len(live), sum(1 << (edits + d) for d in range(e + 1)), np.int64) for e in range(edits + 1)]
    goal = sizes[live, 0] - sizes[live, 1] + edits
    ends = sizes[live, 1]
    for step in range(int(ends[0]) + 1):
        over = int(np.searchsorted(-ends, -step, "left"))  # pairs from here on have been read in full
        if over < len(ends):
            result[live[over:]] = (state[edits][over:] >> goal[over:]) & 1 == 1
            live, ends, goal, x, y = live[:over], ends[:over], goal[:over], x[:, :over], y[:, :over]
            state = [s[:over] for s in state]
        if not len(live):
            break
        same = np.zeros(len(live), np.int64)
        for d in range(2 * edits + 1):
            same |= (x[step + d] == y[step]).astype(np.int64) << d
        new = [state[0] & same]
        for e in range(1, edits + 1):
            new.append(((state[e] & same) | state[e - 1] | (state[e - 1] >> 1) | (new[e - 1] << 1)) & band)
        state = new
    return result


def _letter_counts(lines: list[bytes]) -> np.ndarray:
    """How many bytes of each line fall into each of 32 classes, modulo 16; two numbers per line hold 16 counts each."""
    counts = np.array([np.bincount(np.frombuffer(line, np.uint8) & 31, minlength=32) for line in lines], np.int64).reshape(-1, 2, 16) & 15
    return (counts << np.arange(0, 64, 4)).sum(axis=2)


def letter_difference(x: Column, y: Column) -> Column:
    """Total difference of 16 letter counts of two lines, or less where a count differs by more than 8; an edit adds 2 at most."""
    terms = [F.abs((F.shiftright(x, shift).bitwiseAND(15) - F.shiftright(y, shift).bitwiseAND(15) + 8).bitwiseAND(15) - 8) for shift in range(0, 64, 4)]
    return sum(terms[1:], terms[0])


def _alike(edits: int):
    @returns_memory
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            first = 0
            while first < len(left):
                last, widest = first, 0
                while last < len(left) and max(widest, len(left[last]), len(right[last])) * (last - first + 1) <= PAIR_BYTES or last == first:
                    widest = max(widest, len(left[last]), len(right[last]))
                    last += 1
                yield batch.slice(first, last - first).select([0, 1]).filter(pa.array(within_edits(left[first:last], right[first:last], edits)))
                first = last

    return check


def _key_filter(items: DataFrame) -> np.ndarray:
    """A bit per hash bucket of the given keys; its size is fixed."""
    bucket = F.shiftrightunsigned("item", 64 - FILTER_BITS)
    words = items.groupBy(F.shiftright(bucket, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(item, {64 - FILTER_BITS}) & 63 AS int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for batch in words.toArrow().to_batches():  # 2**19 rows at most
        out[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def line_groups(docs: DataFrame, edits: int = 2, least: int = 40) -> DataFrame:
    """Every line of at least ``least`` bytes (doc_id, line_no, words) with the group of lines that it is alike to."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"))

    @returns_memory
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts, ends, rows, numbers in _long_lines(batch.column(1), least):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + first)), pa.array(numbers), pa.array(_word_counts(data, starts, ends)),
                                                  pa.array(_line_keys(data, starts, ends))], ["doc_id", "line_no", "words", "key"])

    @returns_memory
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, starts, ends, _, _ in _long_lines(batch.column(0), least):
                if len(starts):
                    yield _entries(data, starts, ends, edits)

    found = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        occurrences, "doc_id long, line_no long, words long, key long"), "lines")
    shared = checkpointed(shared_entries(texts.mapInArrow(entries, "token long, item long, probe boolean")), "shared-segments")
    sent = spark.sparkContext.broadcast(np.packbits(_key_filter(shared.select("item"))))

    @returns_memory
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(sent.value).astype(bool)
        for batch in batches:
            for _, data, starts, ends, _, _ in _long_lines(batch.column(0), least):
                keys, at = np.unique(_line_keys(data, starts, ends), return_index=True)
                hit = bits[(keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                lines = [data[a:b].tobytes().lower() for a, b in zip(starts[at[hit]], ends[at[hit]])]
                yield pa.RecordBatch.from_arrays([pa.array(keys[hit]), *map(pa.array, _letter_counts(lines).T), pa.array(lines, pa.binary())], ["item", "letters", "more_letters", "line"])

    stored = checkpointed(texts.mapInArrow(wanted, "item long, letters long, more_letters long, line binary").dropDuplicates(["item"]), "line-texts")
    lettered = checkpointed(shared.join(stored.drop("line"), "item").select("token", "item", "probe", "letters", "more_letters"), "shared-segments")

    def verify(pairs: DataFrame) -> DataFrame:
        left = stored.select(F.col("item").alias("a"), F.col("line").alias("x"))
        right = stored.select(F.col("item").alias("b"), F.col("line").alias("y"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_alike(edits), "a long, b long")

    def allowed(x: str, y: str) -> Column:
        differences = [letter_difference(F.col(f"{x}.{name}"), F.col(f"{y}.{name}")) for name in ("letters", "more_letters")]
        return ~(F.col(f"{x}.probe") & F.col(f"{y}.probe")) & (differences[0] + differences[1] <= 2 * edits)

    roots = link(lettered, allowed, verify, F.col("probe").cast("int"))
    return found.join(roots, found["key"] == roots["node"], "left").select("doc_id", "line_no", "words", F.coalesce("root", "key").alias("group"))


def _sent_if_few(cuts: DataFrame) -> DataFrame:
    """Mark the cuts for broadcast if they list at most ``SENT_LINES`` lines, which saves a shuffle of all texts."""
    listed = cuts.agg(F.sum(F.size("cut_lines"))).first()[0] or 0
    return F.broadcast(cuts) if listed <= SENT_LINES else cuts


def remove_shared_lines(docs: DataFrame, edits: int = 2, least: int = 40, places: int = 10, long_words: int = 50) -> DataFrame:
    """Cut repeated lines, but for the first occurrence of each group.

    Lines of more than ``long_words`` words hardly repeat by chance and are cut
    from the second place on. Others are cut if their group stands in at least
    ``places`` places, in one document or in many. The first occurrence is the
    one with the smallest doc_id, then line number. Lines under ``least`` bytes
    and documents without an id are left alone; equal rows are treated alike.
    A document that loses all its text is dropped: others hold every line of
    it. Adds ``lines_removed``.
    """
    lines = checkpointed(line_groups(docs, edits, least), "line-groups").filter("doc_id IS NOT NULL")
    found = lines.groupBy("group", "doc_id", "line_no").agg(F.max("words").alias("words"))
    common = found.groupBy("group").agg(F.count("*").alias("places"), F.max("words").alias("words"), F.min(F.struct("doc_id", "line_no")).alias("first")) \
        .filter(F.col("places") >= F.when(F.col("words") > long_words, 2).otherwise(places)).select("group", "first")
    removed = lines.join(checkpointed(common, "common-lines"), "group").filter(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("line_no") != F.col("first.line_no")))
    cuts = removed.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set("line_no").alias("cut_lines"))
    left = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("cut_lines", at.cast("long")))
    text = F.when(F.col("cut_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = seal(docs).join(_sent_if_few(checkpointed(cuts, "line-cuts")), F.col("other.doc_id") == F.col("cut_id"), "left")
    out = joined.withColumn("text", text).filter("cut_lines IS NULL OR trim(text) <> ''")
    return unseal(out, docs.columns, lines_removed=F.when(F.col("cut_lines").isNull(), 0).otherwise(F.size("cut_lines")))
