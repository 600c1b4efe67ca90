"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers take few random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


class IsolationForest:
    """An array-backed forest with one row per tree, where node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        self._rows = min(rows_per_tree, len(sample))
        self._height = max(self._rows - 1, 0).bit_length()
        self._features = np.zeros((trees, 1 << self._height), np.int64)
        # A leaf above the last level keeps an infinite threshold, which routes every row left.
        self._splits = np.full(self._features.shape, np.inf)
        self._path_lengths = np.zeros(self._features.shape)
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            self._grow(tree, 1, rng.choice(sample, self._rows, replace=False), rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: near 1 for outliers, 0.5 or less for inliers."""
        if self._rows < 2:
            return np.full(len(rows), 0.5)
        trees = np.arange(len(self._splits))
        nodes = np.ones((len(rows), len(trees)), np.int64)
        for _ in range(self._height):
            values = np.take_along_axis(rows, self._features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self._splits[trees, nodes])
        path_lengths = self._path_lengths[trees, nodes - (1 << self._height)]
        return 2 ** (-path_lengths.mean(axis=1) / _expected_depth(self._rows))

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            leaf = (node << self._height - depth) - (1 << self._height)
            self._path_lengths[tree, leaf] = depth + _expected_depth(len(rows))
            return
        feature = self._features[tree, node] = rng.choice(splittable_features)
        values = rows[:, feature]
        threshold = self._splits[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, rows[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, rows[values > threshold], rng)


def _expected_depth(n_rows: int) -> float:
    """Return the average number of additional splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1, 0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
