"""Gradient-boosted trees with calibrated probabilities, for training sets of bounded size.

The model is a few small arrays, so a task can score a text's candidates locally without
exploding them into rows and aggregating them again.
"""

from dataclasses import dataclass, replace

import numpy as np

_MAX_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with nodes indexed from 1. Values above the split threshold go right."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each sample's raw score: the sum of its leaf values across all trees."""
        total = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for columns, thresholds, leaves in zip(self.columns, self.limits, self.leaves):
            nodes = np.ones(len(features), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    features[row_indices, columns[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - len(leaves)]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each sample's predicted probability of the positive class."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2: float = 2.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, finding splits in histograms of at most 32 bins per feature."""
    bin_edges = np.array(
        [
            np.quantile(
                np.unique(column), np.linspace(0, 1, _MAX_BINS), method="nearest"
            )
            for column in features.T
        ]
    )
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    columns = np.zeros((trees, 1 << depth), np.int64)
    thresholds = np.zeros((trees, 1 << depth))
    leaves = np.zeros((trees, 1 << depth))
    margins = np.zeros(len(features))
    for tree in range(trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(features), np.int64)
        for width in 1 << np.arange(depth):
            column, split_bin = _find_best_splits(
                bins, nodes, width, gradients, hessians, l2
            )
            columns[tree, width : 2 * width], thresholds[tree, width : 2 * width] = (
                column,
                bin_edges[column, split_bin],
            )
            nodes = 2 * nodes + (
                bins[np.arange(len(features)), column[nodes]] > split_bin[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * gradient_sums / (hessian_sums + l2)
        margins += leaves[tree, nodes]
    return BoostedTrees(columns, thresholds, leaves)


def calibrate_model(
    model: BoostedTrees, features: np.ndarray, labels: np.ndarray
) -> BoostedTrees:
    """Calibrate the margins to log-odds on held-out data using Platt scaling (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([model.margins(features), np.ones(len(features))])
    weights = np.zeros(2)
    for _ in range(25):
        predicted = _sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, design.T @ (predicted - targets))
    return replace(model, slope=weights[0], intercept=weights[1])


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 whose held-out precision reaches `precision`, or infinity if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return np.inf


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split column and the last bin of the left child for each node in a tree level."""
    n_columns = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * n_columns + np.arange(n_columns)) * _MAX_BINS + bins
    ).ravel()

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histograms = np.bincount(
            histogram_indices,
            np.repeat(values, n_columns),
            width * n_columns * _MAX_BINS,
        )
        left = histograms.reshape(width, n_columns, _MAX_BINS).cumsum(axis=2)
        return np.array([left, left[..., -1:] - left])

    gains = (
        compute_child_sums(gradients) ** 2 / (compute_child_sums(hessians) + l2)
    ).sum(axis=0)
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _MAX_BINS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
