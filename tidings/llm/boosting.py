"""Gradient-boosted trees for yes-or-no answers, small enough to train on the driver."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Full binary trees of equal depth, fitted to the logistic loss over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
        self.depth, self.start = depth, np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
        self.features = np.zeros((trees, 2**depth - 1), np.int64)
        self.limits = np.full((trees, 2**depth - 1), np.inf)
        self.leaves = np.zeros((trees, 2**depth))
        total = np.full(len(x), self.start)
        cells = np.arange(x.shape[1]) * bins
        for tree in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(x), np.int64)
            for level in range(depth):
                for own in range(2**level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(node == own)
                    if len(rows) >= 20:
                        at = (binned[rows] + cells).ravel()
                        g, h = (np.bincount(at, np.repeat(v[rows], x.shape[1]), x.shape[1] * bins).reshape(-1, bins).cumsum(axis=1)
                                for v in (slope, curve))
                        gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1)
                        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
                        if cut < len(edges[feature]):
                            self.features[tree, own], self.limits[tree, own] = feature, edges[feature][cut]
                node = 2 * node + 1 + (x[np.arange(len(x)), self.features[tree, node]] > self.limits[tree, node])
            leaf = node - (2**depth - 1)
            sums, weights = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, curve, 2**depth)
            self.leaves[tree] = rate * sums / (weights + 1)
            total += self.leaves[tree, leaf]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total
