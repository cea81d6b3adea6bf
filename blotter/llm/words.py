"""Hashed words and word n-grams of Arrow text columns, computed on whole buffers.

Words are runs of bytes of one class, compared after lower-casing A-Z only.
Every function works on slices of half a megabyte, so memory does not depend
on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 19) - 1
BASE = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(excluded: str) -> np.ndarray:
    """A table that is true for each byte value outside ``excluded`` ("00-2F 3A-60", hexadecimal)."""
    inside = np.ones(256, bool)
    for part in excluded.split():
        low, _, high = part.partition("-")
        inside[int(low, 16): int(high or low, 16) + 1] = False
    return inside


#: Words separated by ASCII white space only.
SPACED = byte_class("20 09-0D")
#: Words of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class("00-2F 3A-60 7B-7F") | np.isin(np.arange(256), np.arange(65, 91))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, base, U64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=U64))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64))
    return values[_LOWER] if fold_case else values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for runs of rows of about ``SLICE_BYTES``; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; ``offsets`` are the rows' bounds in ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    here = inside[data]
    before = np.concatenate(([False], here[:-1]))
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    before[cuts] = False
    after = np.concatenate((here[1:], [False]))
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, blind to the case of A-Z unless told otherwise; needs one pass over ``data``."""
    if not len(starts):
        return np.zeros(0, U64)
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverse = _powers(size) if size <= 1 << 21 else _powers.__wrapped__(size)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_byte_values(fold_case)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))


def ngram_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one row, and each one's first word.

    A row with fewer words, but not none, gives one hash of its whole sequence.
    """
    count = len(words)
    if not count:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    factors = mix(np.arange(1, size + 1, dtype=U64)) | U64(1)
    full = np.zeros(count, U64)
    length = np.zeros(count, np.int64)
    for k in range(min(size, count)):
        same = rows[k:] == rows[: count - k]
        full[: count - k] += np.where(same, words[k:] * factors[k], U64(0))
        length[: count - k] += same
    first = np.concatenate(([True], rows[1:] != rows[:-1]))
    at = np.flatnonzero((length == size) | first)
    return mix(full[at] + length[at].astype(U64)), at
