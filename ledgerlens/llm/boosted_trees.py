"""Gradient-boosted regression trees for a yes-or-no question, in numpy.

Small on purpose: it is fitted once on a bounded set of labelled rows and then
applied inside tasks to arrays of features.
"""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Log-odds as a sum of complete binary trees of one depth."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.3, smoothing: float = 1.0):
        self.rounds, self.depth, self.rate, self.smoothing = rounds, depth, rate, smoothing
        self.base = 0.0
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, rows: np.ndarray, answers: np.ndarray) -> BoostedTrees:
        """``answers`` holds 0 and 1; each tree follows the gradient of the logistic loss."""
        tests = [
            (f, edge)
            for f in range(rows.shape[1])
            for edge in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)))[:-1]
        ]
        # One column per possible test: sums over all tests of a level are one matrix product.
        above = np.stack([rows[:, f] > edge for f, edge in tests], axis=1).astype(np.float32)
        share = np.clip(answers.mean(), 1e-6, 1 - 1e-6)
        self.base = float(np.log(share / (1 - share)))
        odds = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-odds))
            gradient, curvature = answers - chance, np.maximum(chance * (1 - chance), 1e-9)
            feature = np.zeros(2**self.depth - 1, np.int64)
            cut = np.full(2**self.depth - 1, np.inf)
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                spread = np.zeros((len(rows), 2 * width), np.float32)
                spread[every, node - first] = gradient
                spread[every, node - first + width] = curvature
                right, whole = above.T @ spread, spread.sum(axis=0)
                left = whole - right
                gain = self._score(right, width) + self._score(left, width) - self._score(whole, width)
                best = gain.argmax(axis=0)
                for k, test in enumerate(best.tolist()):
                    if gain[test, k] > 1e-4:
                        feature[first + k], cut[first + k] = tests[test]
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            leaf = node - (2**self.depth - 1)
            top = np.bincount(leaf, gradient, 2**self.depth)
            value = self.rate * top / (np.bincount(leaf, curvature, 2**self.depth) + self.smoothing)
            odds += value[leaf]
            self.trees.append((feature, cut, value))
        return self

    def _score(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Loss saved by one value for all rows behind the sums (gradients, then curvatures)."""
        return sums[..., :width] ** 2 / (np.maximum(sums[..., width:], 0) + self.smoothing)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, cut, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += value[node - (2**self.depth - 1)]
        return total
