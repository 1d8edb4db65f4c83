"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64

# The L2 penalty on leaf values, and the minimum Hessian sum required in each child of a split.
_L2_PENALTY = 1.0
_MIN_HESSIAN = 1.0


@dataclass(frozen=True, eq=False)
class FlatTrees:
    """Complete binary trees, one per row of each array. The children of node n are 2n + 1 and 2n + 2.

    A sample goes to the right child if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1. Each tree level is vectorised over all samples and trees."""
        num_trees, num_splits = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _logistic(
            self.prior + self.leaves[tree_indices, nodes - num_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> FlatTrees:
    """Minimise log loss by Newton boosting on quantile-binned features. With no samples, the model predicts 0.5."""
    num_splits = 2**depth - 1
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((trees, num_splits), np.intp)
    thresholds = np.full((trees, num_splits), np.inf)
    leaves = np.zeros((trees, num_splits + 1))
    if not len(samples):
        return FlatTrees(features, thresholds, leaves, prior)

    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column).astype(np.uint8)
            for column_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    margins = np.full(len(samples), prior)
    sample_indices = np.arange(len(samples))
    for tree in range(trees):
        probabilities = _logistic(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            num_nodes = 2**level
            split_features, split_bins = _find_best_splits(
                *(
                    _histograms(bins, nodes, num_nodes, weights)
                    for weights in (gradients, hessians)
                )
            )
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        leaf_gradients, leaf_hessians = (
            np.bincount(nodes, weights, num_splits + 1)
            for weights in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * leaf_gradients / (leaf_hessians + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return FlatTrees(features, thresholds, leaves, prior)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value. The last edge is infinite."""
    unique_values = np.append(np.unique(values).astype(np.float64), np.inf)
    quantiles = np.quantile(values, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (
        quantiles
        + unique_values[np.searchsorted(unique_values, quantiles, side="right")]
    ) / 2


def _histograms(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    node_offsets = nodes * _BINS
    return np.stack(
        [
            np.bincount(
                node_offsets + feature_bins, weights, num_nodes * _BINS
            ).reshape(num_nodes, -1)
            for feature_bins in bins
        ],
        axis=1,
    )


def _find_best_splits(
    gradient_histograms: np.ndarray, hessian_histograms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and its left child's highest bin, or the final bin if no gain is positive."""
    left_gradient = gradient_histograms.cumsum(axis=2)
    left_hessian = hessian_histograms.cumsum(axis=2)
    total_gradient = left_gradient[:, :, -1:]
    total_hessian = left_hessian[:, :, -1:]
    gains = (
        left_gradient**2 / (left_hessian + _L2_PENALTY)
        + (total_gradient - left_gradient) ** 2
        / (total_hessian - left_hessian + _L2_PENALTY)
        - total_gradient**2 / (total_hessian + _L2_PENALTY)
    )
    gains[np.minimum(left_hessian, total_hessian - left_hessian) < _MIN_HESSIAN] = 0
    gains = gains.reshape(len(gains), -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), _BINS - 1), _BINS
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
