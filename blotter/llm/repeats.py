"""Stretches of text that repeat a sequence of words again and again.

A run is a stretch of words in which every word equals the one ``period``
places before, at least three periods and 24 words long. Each of its words
stands in it at least three times. So words that stand fewer than three times
in their segment of the text can't belong to a run and split the segment; in
the parts other words have become rare, and so on until nothing changes. Most
texts have no segment left by then. The others are compared with themselves
at the lags that their repeated blocks suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.sealing import seal, unseal
from blotter.llm.words import SPACED, U64, mix, span_hashes, text_slices, word_spans

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Below this period every lag is tried; a power of two.
SHORT_PERIODS = 32
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def frequent_segments(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last + 1 of the stretches of one row that can hold runs."""
    segment = rows.copy()
    left = np.arange(len(words))
    while len(left):
        # How often each word stands in its segment, by sorting both together.
        order = np.lexsort((words[left], segment))
        changes = np.flatnonzero(np.concatenate(([True], (np.diff(segment[order]) != 0) | (words[left][order][1:] != words[left][order][:-1]))))
        times = np.diff(np.append(changes, len(order)))
        often = np.empty(len(left), bool)
        often[order] = np.repeat(times >= LEAST_PERIODS, times)
        kept, kept_segment = left[often], segment[often]
        if not len(kept):
            return
        begins = np.concatenate(([True], (np.diff(kept) != 1) | (np.diff(kept_segment) != 0)))
        numbers = np.cumsum(begins) - 1
        sizes = np.bincount(numbers)
        long = (sizes >= LEAST_WORDS)[numbers]
        if often.all() and long.all():
            starts = np.flatnonzero(begins)
            yield from zip(kept[starts].tolist(), (kept[starts] + sizes).tolist())
            return
        left, segment = kept[long], numbers[long]


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal, as bounds of the words in it."""
    first, last, step = at, at, 64
    while last + lag < len(words):
        differ = np.flatnonzero(words[last: last + step][: len(words) - last - lag] != words[last + lag: last + lag + step])
        if len(differ):
            last += int(differ[0])
            break
        last, step = min(last + step, len(words) - lag), step * 2
    step = 64
    while first:
        low = max(0, first - step)
        differ = np.flatnonzero(words[low: first] != words[low + lag: first + lag])
        if len(differ):
            first = low + int(differ[-1]) + 1
            break
        first, step = low, step * 2
    return first, last + lag


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, last + 1, lag) of every stretch that repeats at a lag below ``SHORT_PERIODS``, by lag."""
    for lag in range(1, min(SHORT_PERIODS - 1, len(words) // LEAST_PERIODS) + 1):
        differ = np.flatnonzero(words[lag:] != words[:-lag])
        bounds = np.concatenate(([-1], differ, [len(words) - lag]))
        for at in np.flatnonzero(np.diff(bounds) - 1 >= max(LEAST_WORDS, LEAST_PERIODS * lag) - lag).tolist():
            yield int(bounds[at]) + 1, int(bounds[at + 1]) + lag, lag


def _returning_blocks(values: np.ndarray, size: int, reach: np.ndarray) -> list[tuple[int, int]]:
    """(lag, start) of blocks that start at a multiple of ``size`` and return ``size`` to twice as many words later.

    ``reach`` tells how far the known runs go that start at a word or before
    it. Blocks that return within one of them are left out.
    """
    anchors = np.arange(0, len(values) - size, size)
    hits = []
    for lags in np.array_split(np.arange(size, 2 * size), max(1, len(anchors) * size >> 20)):
        later = anchors[:, None] + lags
        same = values[np.minimum(later, len(values) - 1)] == values[anchors][:, None]
        rows, columns = np.nonzero(same & (later < len(values)) & (reach[anchors][:, None] < later + size))
        hits.append(np.stack((lags[columns], anchors[rows]), 1))
    return sorted(map(tuple, np.concatenate(hits).tolist()))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, smallest period), in order of their bounds.

    Longer periods are sought between one power of two and the next. A run
    with such a period holds a block as long as the smaller power, starting
    at a multiple of it, that returns one period later. Blocks that return
    within a run of a smaller period lead to nothing: two runs never share as
    many words as their periods together.
    """
    found: dict[tuple[int, int], int] = {}
    reach = np.zeros(len(words) + 1, np.int64)
    for first, last, lag in _short_runs(words):
        if found.setdefault((first, last), lag) == lag:
            reach[first] = max(reach[first], last)
    reach = np.maximum.accumulate(reach)
    size, values = 1, words
    while LEAST_PERIODS * size <= len(words):
        if size >= SHORT_PERIODS:
            done: dict[int, int] = {}
            for lag, at in _returning_blocks(values, size, reach):
                if max(done.get(lag, 0), reach[at]) >= at + lag + size:
                    continue
                first, last = _stretch(words, at, lag)
                done[lag] = last
                if last - first >= LEAST_PERIODS * lag and (first, last) not in found:
                    found[first, last] = lag
                    reach[first:] = np.maximum(reach[first:], last)
        # A value for every block of twice the size, from those of its halves.
        values = mix(values[:-size] * U64(0x9E3779B97F4A7C15) + values[size:])
        size *= 2
    return sorted((first, last - first, lag) for (first, last), lag in found.items())


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """Each row's words joined by single spaces."""
    out = np.append(data, np.uint8(32))
    inner = np.flatnonzero(rows[1:] == rows[:-1])
    out[ends[inner]] = 32
    ends = ends.copy()
    ends[inner] += 1
    edges = np.zeros(len(out) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    lengths = np.bincount(rows, ends - starts, minlength=count).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    text = out[np.cumsum(edges[:-1]) > 0]
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut every run down to its first period and list the runs.

    Words are separated by ASCII white space and compared exactly. The text
    becomes the words that stay, joined by single spaces; texts without runs
    are joined so too. ``runs`` lists all runs of the original text with the
    number of their first word, from 0, their length and period, in order of
    start and period. Runs may overlap; a word stays if it lies in the first
    period of every run that holds it. Null texts count as empty. Other
    columns are kept, but one named ``runs`` is replaced.
    """
    sealed = seal(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                count = len(offsets) - 1
                starts, ends, rows = word_spans(data, offsets, SPACED)
                words = span_hashes(data, starts, ends, fold_case=False)
                row_starts = np.searchsorted(rows, np.arange(count))
                runs: dict[int, list[tuple[int, int, int]]] = {}
                stays = np.ones(len(words), bool)
                for low, high in frequent_segments(words, rows):
                    row = int(rows[low])
                    for start, length, period in find_runs(words[low: high]):
                        stays[low + start + period: low + start + length] = False
                        runs.setdefault(row, []).append((low + start - int(row_starts[row]), length, period))
                listed = [[dict(zip(("start", "length", "period"), r)) for r in sorted(runs.get(row, ()), key=lambda r: (r[0], r[2]))] for row in range(count)]
                kept = np.flatnonzero(stays)
                yield pa.RecordBatch.from_arrays(
                    [_collapsed(data, starts[kept], ends[kept], rows[kept], count), batch.column(1).slice(first, count),
                     pa.array(listed, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))],
                    ["text", "other", "runs"])

    done = sealed.mapInArrow(run, sealed.select("*", F.lit(None).cast(RUNS).alias("runs")).schema)
    return unseal(done, docs.columns, text_col, runs=F.col("runs"))
