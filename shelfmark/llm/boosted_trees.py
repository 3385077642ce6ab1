"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 penalty and ``least_weight`` the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    least_weight: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right when its feature value exceeds the threshold. Nodes with no useful split
    have an infinite threshold, so all samples take the same number of steps.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, one level per step."""
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(self.leaves)), np.int32)
        for _ in range(self.features.shape[1].bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return logistic(
            self.bias + self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by Newton boosting on the logistic loss. With no samples, the model always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    shape = (params.trees if len(samples) else 0), num_internal_nodes
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        bias,
        np.zeros(shape, np.int32),
        np.full(shape, np.inf),
        np.zeros((shape[0], num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), bias)
    for tree in range(params.trees):
        predicted = logistic(margins)
        gradients, hessians, nodes = (
            predicted - labels,
            predicted * (1 - predicted),
            np.zeros(len(samples), np.int64),
        )
        for width in 2 ** np.arange(params.depth):
            features, bins = _best_splits(
                binned, nodes, width, gradients, hessians, params
            )
            level = tree, slice(width - 1, 2 * width - 1)
            forest.features[level], forest.thresholds[level] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, num_internal_nodes + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value. The last edge is infinite."""
    unique_values = np.append(np.unique(values).astype(np.float64), np.inf)
    indices = np.searchsorted(
        unique_values,
        np.quantile(values, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (unique_values[indices] + unique_values[indices + 1]) / 2


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. With no positive gain, all bins go left."""
    histogram_indices = nodes * params.bins + binned

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, width * params.bins).reshape(width, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.ridge)

    left_grad = build_cumulative_histograms(gradients)
    left_hess = build_cumulative_histograms(hessians)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score_leaf(total_grad, total_hess)
    gains = np.where(
        np.minimum(left_hess, total_hess - left_hess) >= params.least_weight, gains, 0
    ).reshape(width, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), params.bins - 1),
        params.bins,
    )
