"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularizes leaf values; a split's gain must exceed ``min_gain``."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 4.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, with nodes in level order.

    Node i routes a sample to node 2i + 2 if its feature exceeds the threshold, otherwise to 2i + 1.
    Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities, traversing each level for all samples and trees at once."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no samples, the model predicts 0.5."""
    n_leaves = 2**params.depth
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.n_trees, n_leaves - 1), np.int64),
        thresholds=np.full((params.n_trees, n_leaves - 1), np.inf),
        leaves=np.zeros((params.n_trees, n_leaves)),
    )
    if not len(samples):
        return model
    edges = np.array([_bin_edges(column, params.n_bins) for column in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), model.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(params.n_trees):
        probabilities = _logistic(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, params
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[feature[nodes], sample_indices] > split_bin[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, n_leaves) for weights in (gradients, hessians)
        )
        model.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between each quantile and the next value; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    bins, nodes, n_nodes, gradients, hessians, params: BoostingParams
):
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = bins + nodes * params.n_bins
    histogram_size = n_nodes * params.n_bins
    histograms = [
        [np.bincount(feature, weights, histogram_size) for feature in histogram_indices]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(bins), n_nodes, -1))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = (
        is_valid * (score_node(left) + score_node(right) - score_node(parent))
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.n_bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.n_bins - 1
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
