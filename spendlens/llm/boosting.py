"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_hessian: float = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored contiguously. Within a tree, node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    depth: int
    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorised over rows and trees."""
        roots = np.arange(0, len(self.values), 2 ** (self.depth + 1) - 1)
        nodes = np.tile(roots, (len(rows), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = 2 * nodes - roots + 1 + go_right
        return sigmoid(self.bias + self.values[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no training rows, it always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (params.trees if len(rows) else 0, 2 ** (params.depth + 1) - 1)
    features = np.zeros(shape, np.int64)
    thresholds = np.full(shape, np.inf)
    values = np.zeros(shape)
    if len(rows):
        edges = np.array([_bin_edges(column, params.bins) for column in rows.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, rows.T)
            ]
        )
        log_odds = np.full(len(rows), bias)
        for tree in range(params.trees):
            predicted = sigmoid(log_odds)
            gradients, hessians = predicted - labels, predicted * (1 - predicted)
            features[tree], split_bins, leaves = _grow_tree(
                binned, gradients, hessians, params
            )
            thresholds[tree] = edges[features[tree], split_bins]
            gradient_sums, hessian_sums = (
                np.bincount(leaves, weights, shape[1])
                for weights in (gradients, hessians)
            )
            values[tree] = (
                -params.learning_rate
                * gradient_sums
                / (hessian_sums + params.l2_penalty)
            )
            log_odds += values[tree][leaves]
    return Forest(
        params.depth, bias, features.ravel(), thresholds.ravel(), values.ravel()
    )


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges at quantiles and in the widest gaps between values, where classes tend to separate."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    quantiles = np.quantile(
        column, np.linspace(0, 1, bins - len(widest_gaps) + 1)[1:], method="lower"
    )
    return np.sort(
        midpoints[np.append(widest_gaps, np.searchsorted(distinct, quantiles))]
    )


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each node's split feature and split bin (the last to go left), and each row's leaf."""
    bins = params.bins
    node_count = 2 ** (params.depth + 1) - 1
    row_indices = np.arange(len(gradients))
    features = np.zeros(node_count, np.int64)
    split_bins = np.full(node_count, bins - 1)
    nodes = np.zeros(len(gradients), np.int64)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2_penalty)

    for level in range(params.depth):
        width = 2**level
        cells = (nodes - (width - 1)) * bins + binned
        histograms = [
            [np.bincount(ids, weights, width * bins) for ids in cells]
            for weights in (gradients, hessians)
        ]
        # Axes: (gradient or hessian, node, feature, bin).
        left = (
            np.reshape(histograms, (2, -1, width, bins)).swapaxes(1, 2).cumsum(axis=3)
        )
        right = left[..., -1:] - left
        is_valid = np.minimum(left[1], right[1]) >= params.min_leaf_hessian
        gains = (
            is_valid * (leaf_gain(left) + leaf_gain(right) - leaf_gain(left[..., -1:]))
        ).reshape(width, -1)
        split_nodes = np.flatnonzero(gains.max(axis=1) > 1e-9)
        best_splits = gains[split_nodes].argmax(axis=1)
        features[split_nodes + width - 1], split_bins[split_nodes + width - 1] = (
            np.divmod(best_splits, bins)
        )
        nodes = (
            2 * nodes + 1 + (binned[features[nodes], row_indices] > split_bins[nodes])
        )
    return features, split_bins, nodes
