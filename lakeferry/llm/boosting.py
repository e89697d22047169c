"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Based on Friedman, "Greedy Function Approximation" (2001), with second-order gains over feature histograms as in
Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. The children of node n are 2n + 1 and 2n + 2.

    A sample goes to the right child if its `feature` exceeds the `threshold`. Unsplit nodes have an infinite
    threshold, so all samples take the same number of steps and traversal is branchless.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (samples[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Minimize logistic loss under per-feature monotonic `constraints`: 1 for non-decreasing, -1 for non-increasing.

    Ties are broken by the first feature and the lowest threshold. With no samples, the model always predicts 0.5.
    """
    edges = np.array([_bin_edges(values, params.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margin, trees = np.full(len(labels), bias), []
    for _ in range(params.trees):
        probs = _sigmoid(margin)
        feature, split_bin, leaf_values, leaf_idx = _grow_tree(
            binned, probs - labels, probs * (1 - probs), constraints, params
        )
        leaf_values *= params.learning_rate
        margin += leaf_values[leaf_idx]
        trees.append((feature, edges[feature, split_bin], leaf_values))
    return Forest(bias, *map(np.array, zip(*trees)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between values: half at quantiles, half in the widest gaps, the last infinite."""
    sorted_values = np.sort(values)
    split_idx = np.flatnonzero(np.diff(sorted_values))
    if len(split_idx) >= num_bins:
        quantiles = np.searchsorted(
            split_idx, np.linspace(0, split_idx[-1], num_bins // 2)
        )
        widest_gaps = np.argsort(
            sorted_values[split_idx] - sorted_values[split_idx + 1], kind="stable"
        )[: num_bins // 2 - 1]
        split_idx = split_idx[np.union1d(quantiles, widest_gaps)]
    return np.pad(
        (sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2,
        (0, num_bins - len(split_idx)),
        constant_values=np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise. Return each node's feature and last left bin, the leaf values, and each sample's leaf."""
    node = np.zeros(len(gradient), np.int64)
    value = np.array([-gradient.sum() / (hessian.sum() + params.l2_penalty)])
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    features, split_bins = [], []
    for _ in range(params.depth):
        nodes, hist_idx = np.arange(len(value)), node * params.bins + binned
        grad_sum, hess_sum, counts = (
            _split_histograms(hist_idx, weights, len(nodes), params.bins)
            for weights in (gradient, hessian, None)
        )
        candidate_values = np.clip(
            -grad_sum / (hess_sum + params.l2_penalty),
            lower[:, None, None],
            upper[:, None, None],
        )
        parent_loss = _leaf_loss(
            grad_sum.sum(axis=0), hess_sum.sum(axis=0), value[:, None, None], params
        )
        gain = parent_loss - _leaf_loss(
            grad_sum, hess_sum, candidate_values, params
        ).sum(axis=0)
        is_valid = (counts.min(axis=0) >= params.min_leaf_rows) & (
            (candidate_values[1] - candidate_values[0]) * constraints[:, None] >= 0
        )
        gain = np.where(is_valid, gain, -np.inf).reshape(len(nodes), -1)

        should_split = gain.max(axis=1) >= params.min_gain
        feature, split_bin = np.divmod(
            np.where(should_split, gain.argmax(axis=1), params.bins - 1), params.bins
        )
        child_values = np.where(
            should_split, candidate_values[:, nodes, feature, split_bin], value
        )
        # To preserve monotonicity, no leaf below a constrained split may cross the midpoint of its two child values.
        midpoint = child_values.mean(axis=0)
        direction = np.outer([-1, 1], constraints[feature] * should_split)
        lower = np.where(direction > 0, midpoint, lower).T.ravel()
        upper = np.where(direction < 0, midpoint, upper).T.ravel()
        value = child_values.T.ravel()
        node = 2 * node + (
            binned[feature[node], np.arange(len(node))] > split_bin[node]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), value, node


def _split_histograms(
    hist_idx: np.ndarray, weights: np.ndarray | None, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Return weight sums for every candidate split, indexed by side (left or right), node, feature and last left bin."""
    histogram = np.array(
        [
            np.bincount(indices, weights, num_nodes * num_bins).reshape(
                num_nodes, num_bins
            )
            for indices in hist_idx
        ]
    )
    left = histogram.swapaxes(0, 1).cumsum(axis=2)
    return np.array([left, left[:, :, -1:] - left])


def _leaf_loss(
    grad_sum: np.ndarray,
    hess_sum: np.ndarray,
    value: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    return grad_sum * value + (hess_sum + params.l2_penalty) * value**2 / 2
