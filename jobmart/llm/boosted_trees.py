"""Histogram gradient-boosted trees for binary classification, stored as flat arrays for vectorised prediction."""

from typing import NamedTuple

import numpy as np

from jobmart.llm.arrays import sigmoid

_NUM_BINS = 128
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-6


class Forest(NamedTuple):
    """An ensemble of complete binary trees of equal depth, stored as one array row per tree.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. A sample goes right if its feature value exceeds the
    threshold, which is infinite for nodes that do not split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(feature_matrix), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.bias
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
    feature_fraction: float = 0.5,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no training rows, every prediction is 0.5.

    Each tree uses a ``feature_fraction`` of the features, sampled with a fixed seed, so that predictions do not
    depend on any single feature.
    """
    bin_edges = np.array([_compute_bin_edges(column) for column in feature_matrix.T])
    binned = np.array(
        [
            np.searchsorted(*pair)
            for pair in zip(bin_edges, feature_matrix.T, strict=True)
        ],
        np.uint8,
    )
    forest = Forest(
        np.zeros((num_trees, 2**depth - 1), np.intp),
        np.full((num_trees, 2**depth - 1), np.inf),
        np.zeros((num_trees, 2**depth)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    logits = np.full(len(labels), forest.bias)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        sampled_features = rng.permutation(len(bin_edges))[
            : int(np.ceil(feature_fraction * len(bin_edges)))
        ]
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, gradients, hessians
            )
            split_features = sampled_features[best_indices]
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_indices] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        forest.leaves[tree] = -learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
        logits += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values, or infinity for the last and unused bins.

    Most edges are placed at quantiles. The rest are placed in the widest gaps, where classes tend to separate.
    """
    values, counts = np.unique(column, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(column), 3 * _NUM_BINS // 4, endpoint=False),
    )
    cut_indices = np.union1d(
        quantiles[quantiles < len(values) - 1],
        np.argsort(np.diff(values))[1 - _NUM_BINS // 4 :],
    )
    return np.pad(
        (values[cut_indices] + values[cut_indices + 1]) / 2,
        (0, _NUM_BINS - len(cut_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    bin_ids = nodes * _NUM_BINS + binned
    cum_grad, cum_hess = (
        np.array([np.bincount(ids, values, num_nodes * _NUM_BINS) for ids in bin_ids])
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    left_scores = cum_grad**2 / (cum_hess + _L2_PENALTY)
    right_scores = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_PENALTY
    )
    gains = (
        (left_scores + right_scores - left_scores[..., -1:])
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    split_features, split_bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return split_features, np.where(
        gains.max(axis=1) > _MIN_GAIN, split_bins, _NUM_BINS - 1
    )
