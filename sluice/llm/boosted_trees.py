"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of one depth fitted to the logistic loss, stored as flat arrays."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> None:
        self.depth = depth
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in features.T]
        binned = np.column_stack([np.searchsorted(cuts, c) for cuts, c in zip(self.cuts, features.T)])
        share = min(max(labels.mean(), 1e-6), 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        self.columns = np.zeros((trees, 2**depth - 1), np.int64)
        self.limits = np.full((trees, 2**depth - 1), np.inf)
        self.leaves = np.zeros((trees, 2**depth))
        margin = np.full(len(labels), self.start)
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            for level in range(depth):
                self._split(tree, level, node, binned, slope, curve, ridge)
                at = 2**level - 1 + node
                node = 2 * node + (features[np.arange(len(node)), self.columns[tree, at]] > self.limits[tree, at])
            sums = np.bincount(node, slope, 2**depth), np.bincount(node, curve, 2**depth)
            self.leaves[tree] = rate * sums[0] / (sums[1] + ridge)
            margin += self.leaves[tree][node]

    def _split(self, tree: int, level: int, node: np.ndarray, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: float) -> None:
        """The best column and limit for every node of a level."""
        nodes = 2**level
        best = np.full(nodes, 1e-9)
        for column, cuts in enumerate(self.cuts):
            if not len(cuts):
                continue
            place, shape = node * BINS + binned[:, column], (nodes, BINS)
            g = np.bincount(place, slope, nodes * BINS).reshape(shape).cumsum(axis=1)
            h = np.bincount(place, curve, nodes * BINS).reshape(shape).cumsum(axis=1)
            total_g, total_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
            gain = gain[:, : len(cuts)]
            at = gain.argmax(axis=1)
            better = np.flatnonzero(gain[np.arange(nodes), at] > best)
            best[better] = gain[better, at[better]]
            self.columns[tree, nodes - 1 + better] = column
            self.limits[tree, nodes - 1 + better] = cuts[at[better]]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        rows, out = np.arange(len(features)), np.full(len(features), self.start)
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            node = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (features[rows, columns[at]] > limits[at])
            out += leaves[node]
        return out
