"""Gradient-boosted decision trees for yes/no labels."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth, each fitted to what the ones before it got wrong."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Learn from a matrix of features and labels of 0 or 1."""
        edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], axis=1)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = np.log(share / (1 - share))
        self.features = np.zeros((self.trees, 2**self.depth - 1), np.int64)
        self.limits = np.full((self.trees, 2**self.depth - 1), np.inf)
        self.leaves = np.zeros((self.trees, 2**self.depth))
        value = np.full(len(rows), self.start)
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-value))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                gains = np.stack([self.gains(node * BINS + binned[:, f], width, slope, bend) for f in range(rows.shape[1])])
                right = np.zeros(len(rows), bool)
                for k in range(width):
                    feature, cut = np.unravel_index(gains[:, k].argmax(), gains[:, k].shape)
                    if gains[feature, k, cut] > 1e-9:
                        self.features[tree, first + k], self.limits[tree, first + k] = feature, edges[cut, feature]
                        right |= (node == k) & (binned[:, feature] > cut)
                node = 2 * node + right
            size = 2**self.depth
            self.leaves[tree] = self.rate * np.bincount(node, slope, size) / (np.bincount(node, bend, size) + self.penalty)
            value += self.leaves[tree][node]
        return self

    def gains(self, cells: np.ndarray, width: int, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
        """What each cut of each node wins: [node, cut after bin]."""
        slopes, bends = (np.bincount(cells, x, width * BINS).reshape(width, BINS).cumsum(axis=1) for x in (slope, bend))
        fit = lambda s, b: s * s / (b + self.penalty)
        all_slope, all_bend = slopes[:, -1:], bends[:, -1:]
        return (fit(slopes, bends) + fit(all_slope - slopes, all_bend - bends) - fit(all_slope, all_bend))[:, :-1]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        value, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            value += leaves[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-value))
