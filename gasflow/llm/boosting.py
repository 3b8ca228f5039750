"""Gradient-boosted trees for yes-or-no questions on small training sets."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of one depth, fitted to the logistic loss on features
    cut into at most 32 bins."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25):
        self.depth = depth
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        bins = self.bins(x)
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.zeros(len(y))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(self.grow(bins, y - p, p * (1 - p), rate))
            score += self.leaves(bins, *self.trees[-1])

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, column, "right") for cut, column in zip(self.cuts, x.T, strict=True)]).astype(np.int64)

    def grow(self, bins: np.ndarray, residual: np.ndarray, weight: np.ndarray, rate: float) -> tuple[np.ndarray, ...]:
        feature, cut = np.zeros(2**self.depth, np.int64), np.full(2**self.depth, 99)
        node = np.ones(len(residual), np.int64)
        for level in range(self.depth):
            first, n = 2**level, 2**level
            best = np.zeros(n)
            for f, column in enumerate(bins):
                cell = (node - first) * 32 + column
                g = np.bincount(cell, residual, n * 32).reshape(n, 32).cumsum(1)
                h = np.bincount(cell, weight, n * 32).reshape(n, 32).cumsum(1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                top = gain.argmax(1)
                better = gain[np.arange(n), top] > best + 1e-9
                best[better] = gain[np.arange(n), top][better]
                feature[first : first + n][better], cut[first : first + n][better] = f, top[better]
            node = 2 * node + (bins[feature[node], np.arange(len(node))] > cut[node])
        leaf = node - 2**self.depth
        g, h = np.bincount(leaf, residual, 2**self.depth), np.bincount(leaf, weight, 2**self.depth)
        return feature, cut, rate * g / (h + 1)

    def leaves(self, bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
        node, rows = np.ones(bins.shape[1], np.int64), np.arange(bins.shape[1])
        for _ in range(self.depth):
            node = 2 * node + (bins[feature[node], rows] > cut[node])
        return value[node - 2**self.depth]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        return sum(self.leaves(bins, *tree) for tree in self.trees)
