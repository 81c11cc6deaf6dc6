"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold, so all points go to its left child.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    """The path length of each bottom-level node, normalized by the average path length."""

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        trees = np.arange(len(self.feature))
        rows = np.arange(len(points))[:, None]
        node = np.zeros((len(points), len(trees)), np.intp)
        for _ in range(self.feature.shape[1].bit_length() - 1):
            goes_right = (
                points[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return 2.0 ** -self.path_length[trees, node].mean(axis=1)


def fit_forest(
    points: np.ndarray, trees: int, tree_points: int, seed: int = 0
) -> IsolationForest:
    """Fit each tree on its own subsample of ``points``. With under two samples, scores are 0.5."""
    rng = np.random.default_rng(seed)
    sample_size = min(tree_points, len(points))
    max_depth = math.ceil(math.log2(max(sample_size, 1)))
    shape = (trees, 2 ** (max_depth + 1) - 1)
    forest = IsolationForest(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape)
    )

    def build_subtree(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
        low = samples.min(axis=0, initial=np.inf)
        high = samples.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            leftmost = (node + 1) * 2 ** (max_depth - depth) - 1
            forest.path_length[tree, leftmost] = (
                depth + _average_path_length(len(samples))
            ) / _average_path_length(sample_size)
            return
        feature = forest.feature[tree, node] = rng.choice(splittable_features)
        threshold = forest.threshold[tree, node] = rng.uniform(
            low[feature], high[feature]
        )
        goes_right = samples[:, feature] > threshold
        build_subtree(tree, 2 * node + 1, depth + 1, samples[~goes_right])
        build_subtree(tree, 2 * node + 2, depth + 1, samples[goes_right])

    for tree in range(trees if max_depth else 0):
        build_subtree(
            tree, 0, 0, points[rng.choice(len(points), sample_size, replace=False)]
        )
    return forest


def _average_path_length(count: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``count`` points."""
    if count <= 2:
        return max(count - 1, 0)
    return 2 * (math.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count
