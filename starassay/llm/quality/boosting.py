"""Histogram gradient-boosted trees with logistic loss.

See Friedman, "Greedy Function Approximation" (2001), and Ke et al., "LightGBM" (NeurIPS 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    Attributes:
        bins: Maximum number of quantile bins per feature. Splits fall on bin boundaries.
        penalty: L2 regularisation of the leaf values.
        min_leaf_weight: Minimum sum of Hessians required on each side of a split.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    penalty: float = 5.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees flattened into arrays, one row per tree.

    Node ``i`` has left child ``2i + 1`` and right child ``2i + 2``. A sample goes right if its
    feature value exceeds the threshold. A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int32)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit a classifier to a feature matrix and 0/1 labels. With no samples, it predicts 0.5."""
    edges = _compute_bin_edges(samples, config.bins)
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    trees = []
    for _ in range(config.trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        features, split_bins, leaf_indices = _grow_tree(
            binned, gradients, hessians, config
        )
        grad_sums, hess_sums = (
            np.bincount(leaf_indices, values, 2**config.depth)
            for values in (gradients, hessians)
        )
        leaf_values = -config.learning_rate * grad_sums / (hess_sums + config.penalty)
        margins += leaf_values[leaf_indices]
        trees.append((features, edges[features, split_bins], leaf_values))
    return BoostedTrees(bias, *map(np.array, zip(*trees, strict=True)))


def _compute_bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges per feature, midway between a quantile and the next larger value."""
    edges = np.full((samples.shape[1], num_bins), np.inf)
    for feature, values in enumerate(
        np.sort(samples.T.astype(float)) if len(samples) else ()
    ):
        quantiles = np.unique(values[np.arange(1, num_bins) * len(values) // num_bins])
        next_values = np.append(values, np.inf)[
            np.searchsorted(values, quantiles, "right")
        ]
        edges[feature, : len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last bin that goes left), and each
    sample's leaf index.
    """
    row = np.arange(len(gradients))
    node = np.zeros_like(row)
    features, split_bins = [], []
    for level in range(config.depth):
        flat_indices = binned + node * config.bins
        histograms = (
            _build_histograms(flat_indices, values, 2**level, config)
            for values in (gradients, hessians)
        )
        feature, split_bin = _find_best_splits(*histograms, config)
        node = 2 * node + (binned[feature[node], row] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node


def _build_histograms(
    flat_indices: np.ndarray, values: np.ndarray, num_nodes: int, config: BoostingConfig
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin."""
    by_feature = [
        np.bincount(indices, values, num_nodes * config.bins)
        for indices in flat_indices
    ]
    return np.reshape(by_feature, (len(flat_indices), num_nodes, config.bins)).swapaxes(
        0, 1
    )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.penalty)

    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score_leaf(total_grad, total_hess)
    gains[np.minimum(left_hess, total_hess - left_hess) < config.min_leaf_weight] = 0
    gains = gains.reshape(len(gains), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, config.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
