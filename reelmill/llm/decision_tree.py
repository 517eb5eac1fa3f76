"""A decision tree classifier, fitted on a small table and applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node: rows with `feature` <= `threshold` go to `low`. Leaves are booleans."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
) -> Tree:
    """Fit a tree greedily by Gini impurity. Each leaf predicts its majority class."""
    majority_class = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = {
        name: _find_best_split(values, labels, min_samples_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_class
    is_low = features[feature] <= threshold
    low, high = (
        fit_tree(
            {n: v[mask] for n, v in features.items()},
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
        )
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return (impurity, threshold) for the split on `values` that minimizes impurity."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    low_positives = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    split_index = impurity.argmin()
    return (
        float(impurity[split_index]),
        float(values[split_index] + values[split_index + 1]) / 2,
    )


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a nested when/otherwise expression."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
