"""A full-text index over integer sequences: Burrows-Wheeler transform, wavelet ranks, sampled positions.

All searches run for many patterns at once as numpy operations.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    size = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(size - reach, 0)] = rank[reach:] + 1
        pair = rank * (size + 2) + following
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == size - 1:
            return order
        reach *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels: list[tuple[np.ndarray, int]] = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((np.concatenate(([0], np.cumsum(ones))), int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(self.levels):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds integer patterns in ``text``, whose symbols are 1 or more; 0 marks its end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``patterns`` (padded behind its length)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > column) & (low < high))
            symbol = patterns[live, column]
            absent = symbol >= len(self.before) - 1
            symbol = np.where(absent, 0, symbol)
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = np.where(absent, low[live], self.before[symbol] + self.ranks.rank(symbol, high[live]))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each walked back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.last[at]
            rows[walking] = self.before[symbol] + self.ranks.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.position[self.sample_rank[rows]] + steps
