"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Splits use the second-order gain of Chen and Guestrin (2016). A split on a constrained feature must order its
child values in the required direction. Their midpoint then bounds all descendant leaves, so the constraint
holds globally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 30
    depth: int = 4
    learning_rate: float = 0.4
    ridge: float = 1.0
    min_gain: float = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """A flattened tree ensemble. Both children of a leaf point back to it, so every traversal takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row with a vectorized traversal of all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(features))


class _Node(NamedTuple):
    feature: int
    threshold: float
    children: tuple[int, int]
    value: float


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams,
) -> BoostedTrees:
    """Fit a model that predicts the probability of label 1.

    The probability is non-decreasing in features whose entry in ``constraints`` is 1, and non-increasing for -1.
    The prior adds pseudocounts of two for label 1 and one for label 0, so a model with no training data predicts 1.
    """
    prior = np.log((labels.sum() + 2) / (len(labels) - labels.sum() + 1))
    builder = _TreeBuilder(features, np.array(constraints), params, prior)
    roots = [0, *(builder.add_tree(labels) for _ in range(params.trees))]
    return BoostedTrees(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth
    )


class _TreeBuilder:
    """Appends trees to a flat node list. Each node's row indices are stored once per feature, sorted by that feature."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        params: BoostingParams,
        prior: float,
    ):
        self.columns = np.ascontiguousarray(features.T)
        self.monotone = constraints
        self.boosting = params
        self.all_rows = np.argsort(self.columns, axis=1, kind="stable")
        self.nodes = [_Node(0, 0.0, (0, 0), prior)]
        self.log_odds = np.full(len(features), prior)
        self.gradients = self.curvatures = np.zeros(len(features))

    def add_tree(self, labels: np.ndarray) -> int:
        probabilities = _logistic(self.log_odds)
        self.gradients, self.curvatures = probabilities - labels, probabilities * (
            1 - probabilities
        )
        return self._grow(self.all_rows, self.boosting.depth, (-np.inf, np.inf))

    def _grow(self, rows: np.ndarray, depth: int, bounds: tuple[float, float]) -> int:
        node_id = len(self.nodes)
        value, loss = self._leaf(
            self.gradients[rows[0]].sum(), self.curvatures[rows[0]].sum(), bounds
        )
        self.nodes.append(
            _Node(0, 0.0, (node_id, node_id), value * self.boosting.learning_rate)
        )
        split = (
            self._best_split(rows, bounds, loss)
            if depth and rows.shape[1] > 1
            else None
        )
        if split is None:
            self.log_odds[rows[0]] += self.nodes[node_id].value
            return node_id

        feature, threshold, midpoint = split
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self.monotone[feature]
        ]
        goes_right = (self.columns[feature] > threshold)[rows]
        children = tuple(
            self._grow(rows[mask].reshape(len(rows), -1), depth - 1, subtree_bounds)
            for mask, subtree_bounds in zip((~goes_right, goes_right), child_bounds)
        )
        self.nodes[node_id] = _Node(feature, threshold, children, 0.0)
        return node_id

    def _best_split(
        self, rows: np.ndarray, bounds: tuple[float, float], parent_loss: float
    ) -> tuple | None:
        """Return the best split as (feature, threshold, leaf value midpoint), or None if no gain exceeds ``min_gain``."""
        gradient_sums = self.gradients[rows].cumsum(axis=1)
        hessian_sums = self.curvatures[rows].cumsum(axis=1)
        left_value, left_loss = self._leaf(
            gradient_sums[:, :-1], hessian_sums[:, :-1], bounds
        )
        right_value, right_loss = self._leaf(
            gradient_sums[:, -1:] - gradient_sums[:, :-1],
            hessian_sums[:, -1:] - hessian_sums[:, :-1],
            bounds,
        )
        values = np.take_along_axis(self.columns, rows, axis=1)
        is_valid = (values[:, :-1] < values[:, 1:]) & (
            self.monotone[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, -np.inf)
        feature, split_index = best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= self.boosting.min_gain:
            return None
        return (
            feature,
            values[feature, split_index : split_index + 2].mean(),
            (left_value[best] + right_value[best]) / 2,
        )

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting change in loss."""
        hessian = hessian + self.boosting.ridge
        value = np.clip(-gradient / hessian, *bounds)
        return value, value * (gradient + hessian * value / 2)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
