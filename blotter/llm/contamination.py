"""Finding benchmark passages inside documents.

Words are runs of ASCII letters, digits and non-ASCII characters, compared
after lower-casing A-Z. A window is a run of 13 words of an item; a shorter
item is one window. Each batch of documents is a shard with an index of its
own: stretches whose neighbouring words also stand side by side in some item
are kept, an FM-index over them is searched for all windows backwards, and
the found occurrences are merged into spans. No stretch that could hold a
window is left out, so the result is exact.

Items are searched in blocks of a bounded number of words, one pipelined step
per block, so a benchmark of any size fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.fmindex import FMIndex
from blotter.llm.memory import returns_memory
from blotter.llm.sealing import seal, unseal
from blotter.llm.words import ALPHANUMERIC, mix, span_hashes, text_slices, word_spans

BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
SPANS = "array<struct<first_word:long,last_word:long,start_byte:long,end_byte:long>>"


class Windows(NamedTuple):
    """The windows of a block of items."""

    words: np.ndarray      # distinct word hashes, sorted; the symbol of a word is its place plus 2
    patterns: np.ndarray   # symbols of each distinct window
    lengths: np.ndarray
    items: list[list[str]]  # items that hold each window
    pairs: np.ndarray      # which hashed pairs of neighbouring words occur
    single: np.ndarray     # hashes of one-word windows


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] + np.uint64(3) * words[1:]) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_windows(items: list[tuple[str, str | None]], size: int) -> Windows:
    held: dict[tuple, set[str]] = {}
    pairs, seen = np.zeros(1 << FILTER_BITS, bool), [np.zeros(0, np.uint64)]
    for (first, data, offsets) in text_slices(pa.array([text for _, text in items], pa.string())):
        starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        seen.append(hashes)
        if len(hashes) > 1:
            pairs[_pair_slots(hashes)[rows[1:] == rows[:-1]]] = True
        for row in np.unique(rows):
            own = hashes[rows == row].tolist()
            for at in range(max(1, len(own) - size + 1)):
                held.setdefault(tuple(own[at: at + size]), set()).add(items[first + int(row)][0])
    words = np.unique(np.concatenate(seen))
    patterns = np.zeros((len(held), size), np.int64)
    for k, window in enumerate(held):
        patterns[k, : len(window)] = np.searchsorted(words, np.array(window, np.uint64)) + 2
    lengths = np.array([len(window) for window in held], np.int64)
    single = np.array([window[0] for window in held if len(window) == 1], np.uint64)
    return Windows(words, patterns, lengths, [sorted(x) for x in held.values()], pairs, single)


def _stretches(hashes: np.ndarray, rows: np.ndarray, windows: Windows) -> np.ndarray:
    """Words that may belong to a window: runs of known pairs long enough for the shortest one."""
    keep = np.isin(hashes, windows.single) if len(windows.single) else np.zeros(len(hashes), bool)
    longer = windows.lengths[windows.lengths > 1]
    if len(longer) and len(hashes) > 1:
        known = windows.pairs[_pair_slots(hashes)] & (rows[1:] == rows[:-1])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        enough = ends - starts >= longer.min() - 1
        marks = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(marks, starts[enough], 1)
        np.add.at(marks, ends[enough] + 1, -1)
        keep |= np.cumsum(marks[:-1]) > 0
    return np.flatnonzero(keep)


def _occurrences(hashes: np.ndarray, rows: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence in a shard."""
    none = np.zeros(0, np.int64)
    kept = _stretches(hashes, rows, windows)
    if not len(kept):
        return none, none
    place = np.minimum(np.searchsorted(windows.words, hashes[kept]), len(windows.words) - 1)
    symbols = np.where(windows.words[place] == hashes[kept], place + 2, 1)
    cuts = np.flatnonzero((np.diff(kept) > 1) | (np.diff(rows[kept]) > 0)) + 1
    text, origin = np.insert(symbols, cuts, 1), np.insert(kept, cuts, -1)
    index = FMIndex(text)
    low, high = index.search(windows.patterns, windows.lengths)
    counts = high - low
    found = np.repeat(np.arange(len(counts)), counts)
    suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    return origin[index.locate(suffixes)], found


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first_word"], s["last_word"])):
        if out and span["first_word"] <= out[-1]["last_word"] + 1:
            if span["last_word"] > out[-1]["last_word"]:
                out[-1] |= {"last_word": span["last_word"], "end_byte": span["end_byte"]}
        else:
            out.append(dict(span))
    return out


def _shard(column: pa.Array, windows: Windows) -> tuple[np.ndarray, dict[int, tuple[list[dict], set[str]]]]:
    """Words of each row; spans and items of the rows with occurrences."""
    counts, hits = np.zeros(len(column), np.int64), {}
    for first, data, offsets in text_slices(column):
        starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
        size = np.bincount(rows, minlength=len(offsets) - 1)
        counts[first: first + len(size)] = size
        before = np.cumsum(size) - size
        if not len(windows.lengths):
            continue
        at, found = _occurrences(span_hashes(data, starts, ends), rows, windows)
        for word, window in zip(at.tolist(), found.tolist()):
            row, last = int(rows[word]), word + int(windows.lengths[window]) - 1
            spans, items = hits.setdefault(first + row, ([], set()))
            spans.append({"first_word": word - int(before[row]), "last_word": last - int(before[row]),
                          "start_byte": int(starts[word] - offsets[row]), "end_byte": int(ends[last] - offsets[row])})
            items.update(windows.items[window])
    return counts, hits


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add n_words, hit_spans (merged, in words and UTF-8 bytes) and hit_items to every document.

    Null texts have no words; items without words or without an id are never
    found. The new columns replace others of their names.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (6 * BLOCK_WORDS)) or 1
    out = seal(docs, text_col).withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(SPANS), "hit_items": F.array().cast("array<string>")})
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast(item_windows([tuple(r) for r in own.collect()], window))  # a block's words at most
        drop = not keep_text and block == blocks - 1
        out = out.mapInArrow(_searcher(sent, drop), (out.drop("text") if drop else out).schema)
    return unseal(out, [c for c in docs.columns if keep_text or c != text_col], text_col,
                  **{name: F.col(name) for name in ("n_words", "hit_spans", "hit_items")})


def _searcher(sent, drop_text: bool):
    @returns_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            counts, hits = _shard(batch.column(0), sent.value)
            columns = dict(zip(names, batch.columns))
            columns["n_words"] = pa.array(counts)
            if hits:
                spans, items = columns["hit_spans"].to_pylist(), columns["hit_items"].to_pylist()
                for row, (more, found) in hits.items():
                    spans[row] = _merged(spans[row] + more)
                    items[row] = sorted(found.union(items[row]))
                columns["hit_spans"] = pa.array(spans, columns["hit_spans"].type)
                columns["hit_items"] = pa.array(items, columns["hit_items"].type)
            if drop_text:
                del columns["text"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return search


def hit_words() -> Column:
    """Words of a document that lie in an occurrence."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["last_word"] - s["first_word"] + 1)


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words lie in occurrences."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("n_words"))


def without_spans(text: Column) -> Column:
    """The text with its hit spans cut out."""
    data = F.encode(text, "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("hit_spans", lambda s: s["end_byte"]))
    starts = F.concat(F.transform("hit_spans", lambda s: s["start_byte"]), F.array(F.octet_length(text).cast("long")))
    parts = F.zip_with(ends, starts, lambda end, start: F.decode(F.substring(data, (end + 1).cast("int"), (start - end).cast("int")), "UTF-8"))
    return F.array_join(parts, "")
