"""A binary decision tree classifier for small datasets, using Gini impurity to choose splits."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Leaves are represented by their boolean prediction."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    first: Sequence[int] = (),
) -> Split | bool:
    """Fit a tree, considering only the ``first`` features while any of them has a valid split.

    Ties between splits go to the lower feature index, then the lower threshold. A tied leaf
    predicts True.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or len(labels) < 2 * min_leaf:
        return majority
    order = np.argsort(samples, axis=0, kind="stable")
    values = np.take_along_axis(samples, order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    positives = np.cumsum(labels[order], axis=0)[:-1]
    cost = _impurity(positives, n_left) + _impurity(
        labels.sum() - positives, len(labels) - n_left
    )
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, len(labels) - n_left) >= min_leaf
    )
    if is_valid[:, list(first)].any():
        is_valid &= np.isin(np.arange(samples.shape[1]), first)
    cost = np.where(is_valid, cost, np.inf).T
    if cost.min() >= _impurity(labels.sum(), len(labels)):
        return majority
    feature, split_index = map(int, np.unravel_index(cost.argmin(), cost.shape))
    threshold = float(values[split_index : split_index + 2, feature].mean())
    left_mask = samples[:, feature] <= threshold
    left, right = (
        fit_tree(samples[mask], labels[mask], max_depth - 1, min_leaf, first)
        for mask in (left_mask, ~left_mask)
    )
    return left if left is right else Split(feature, threshold, left, right)


def predict(tree: Split | bool, sample: list[float]) -> bool:
    """Return the predicted label for ``sample``."""
    while not isinstance(tree, bool):
        tree = tree.at_most if sample[tree.feature] <= tree.threshold else tree.above
    return tree


def _impurity(positives: np.ndarray, n_samples: np.ndarray) -> np.ndarray:
    return positives * (n_samples - positives) / n_samples
