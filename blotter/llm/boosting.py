"""Gradient boosting of small symmetric trees for two classes, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class BoostedTrees(NamedTuple):
    """Each tree asks the same question of all rows at a depth, so a row's leaf is a number made of its answers."""
    columns: np.ndarray     # (trees, depth)
    thresholds: np.ndarray  # (trees, depth): answer is yes above it
    leaves: np.ndarray      # (trees, 2 ** depth)
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.start)
        for columns, thresholds, leaves in zip(self.columns, self.thresholds, self.leaves):
            odds += leaves[(x[:, columns] > thresholds) @ (1 << np.arange(len(columns)))]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, penalty: float = 2.0) -> BoostedTrees:
    """Learn to tell rows with ``y`` = 1 from those with 0; every tree corrects the errors of those before it."""
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, x.T)], 1)
    odds = np.full(len(x), start)
    model = BoostedTrees(np.zeros((trees, depth), int), np.zeros((trees, depth)), np.zeros((trees, 1 << depth)), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = y - chance, chance * (1 - chance)
        leaf = np.zeros(len(x), int)
        for level in range(depth):
            gains = [_gains(leaf, bins[:, c], slope, bend, 1 << level, penalty)[: len(edges[c])] for c in range(x.shape[1])]
            column = int(np.argmax([g.max() for g in gains]))
            split = int(np.argmax(gains[column]))
            model.columns[tree, level], model.thresholds[tree, level] = column, edges[column][split]
            leaf |= (bins[:, column] > split).astype(int) << level
        sums = [np.bincount(leaf, values, 1 << depth) for values in (slope, bend)]
        model.leaves[tree] = rate * sums[0] / (sums[1] + penalty)
        odds += model.leaves[tree][leaf]
    return model


def _gains(leaf: np.ndarray, bins: np.ndarray, slope: np.ndarray, bend: np.ndarray, leaves: int, penalty: float) -> np.ndarray:
    """How much better the fit gets by splitting all leaves after each bin of a column."""
    slopes, bends = (np.cumsum(np.bincount(leaf * (BINS + 1) + bins, values, leaves * (BINS + 1)).reshape(leaves, -1), axis=1) for values in (slope, bend))
    below, above = slopes ** 2 / (bends + penalty), (slopes[:, -1:] - slopes) ** 2 / (bends[:, -1:] - bends + penalty)
    return (below + above).sum(axis=0)
