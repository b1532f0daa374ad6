"""Gradient-boosted binary classifier with monotonic constraints, stored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hopweave.llm.logistic import sigmoid

Bounds = tuple[float, float]


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays indexed by node.

    A row is routed to ``child[node]``, or to ``child[node] + 1`` if its ``feature[node]`` exceeds
    ``threshold[node]``. A leaf points to itself and has an infinite threshold.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row, traversing all trees level by level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Second-order boosting of the log loss on binned features (Chen and Guestrin, 2016)."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> Forest:
        """Fit a forest with per-feature constraints: non-decreasing (1) or non-increasing (-1).

        A split on a constrained feature must order its child values accordingly, and their midpoint
        bounds both subtrees. With no training rows, every predicted probability is 0.5.
        """
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = [_compute_bin_edges(column, self.bins) for column in features.T]
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)]
        )
        logits = np.full(len(features), bias)
        nodes = []
        roots = []

        def grow_tree(
            node: int, indices: np.ndarray, level: int, bounds: Bounds
        ) -> None:
            stats = grad_hess[:, indices]
            split = level < self.depth and self._split(
                binned[indices], stats, constraints, bounds
            )
            if not split:
                value = self.learning_rate * self._leaf(stats.sum(axis=1), bounds)[0]
                nodes[node] = (0, np.inf, node, value)
                logits[indices] += value
                return
            (feature, split_bin, midpoint), child = split, len(nodes)
            nodes[node] = (feature, edges[feature][split_bin], child, 0.0)
            nodes.extend([None, None])
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            left_bounds, right_bounds = child_bounds[constraints[feature]]
            is_left = binned[indices, feature] <= split_bin
            grow_tree(child, indices[is_left], level + 1, left_bounds)
            grow_tree(child + 1, indices[~is_left], level + 1, right_bounds)

        for _ in range(self.trees):
            p = sigmoid(logits)
            grad_hess = np.stack([labels - p, p * (1 - p)])
            roots.append(len(nodes))
            nodes.append(None)
            grow_tree(roots[-1], np.arange(len(features)), 0, (-np.inf, np.inf))
        return Forest(bias, self.depth, np.array(roots), *map(np.array, zip(*nodes)))

    def _leaf(
        self, grad_hess: np.ndarray, bounds: Bounds
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its gain from summed gradients and hessians."""
        neg_gradient = grad_hess[0]
        hessian = grad_hess[1] + self.ridge
        value = np.clip(neg_gradient / hessian, *bounds)
        return value, value * (neg_gradient - hessian * value / 2)

    def _split(
        self,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        bounds: Bounds,
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, last left bin, value midpoint), or None."""
        width = binned.shape[1]
        bin_ids = (binned + np.arange(width) * self.bins).ravel()
        weights = [np.repeat(stat, width) for stat in grad_hess]
        histogram = np.stack(
            [np.bincount(bin_ids, w, width * self.bins) for w in (*weights, None)]
        )
        left = histogram.reshape(3, width, self.bins).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = self._leaf(left, bounds)
        right_value, right_gain = self._leaf(right, bounds)
        gain = left_gain + right_gain - left_gain[:, -1:]
        has_empty_child = (left[2] == 0) | (right[2] == 0)
        gain[
            has_empty_child | (constraints[:, None] * (right_value - left_value) < 0)
        ] = 0
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        midpoint = (
            left_value[feature, split_bin] + right_value[feature, split_bin]
        ) / 2
        return (
            (feature, split_bin, midpoint) if gain[feature, split_bin] > 1e-6 else None
        )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` edges, each halfway from a quantile to the next distinct value."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
