"""Gradient-boosted trees with monotonic constraints, which MLlib does not support, stored as flat node arrays.

Leaf values are a Newton step on the logistic loss (Chen and Guestrin, "XGBoost: a scalable tree boosting system",
2016). A split on a constrained feature must order its child values in the required direction. Their midpoint then
bounds all leaves in both subtrees, so the whole ensemble is monotonic in that feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class TreeEnsemble:
    """Concatenated node arrays for all trees. A row goes left if its feature value is at most the threshold.

    Both child pointers of a leaf point to itself, so traversal is vectorised over rows and trees without branching.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.base + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    n_trees: int = 60
    max_depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 2.0
    n_bins: int = 64

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: np.ndarray
    ) -> TreeEnsemble:
        """Fit an ensemble to labels in [0, 1]. With no training rows, the model always predicts 0.5.

        ``constraints`` gives the monotonic constraint per feature: +1 (increasing), -1 (decreasing) or 0 (none).
        """
        base_score = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        nodes: list[tuple] = []
        roots = []
        if len(labels):
            builder = _TreeBuilder(
                self, features, labels, constraints, base_score, nodes
            )
            roots = [
                builder.add_node(np.arange(len(labels))) for _ in range(self.n_trees)
            ]
        node_array = np.array(nodes, _NODE_DTYPE)
        return TreeEnsemble(
            *(node_array[name].copy() for name in _NODE_DTYPE.names),
            np.array(roots, np.int32),
            self.max_depth,
            base_score,
        )


class _TreeBuilder:
    """Training state: the binned features, the current raw scores and the node list that trees are appended to."""

    def __init__(
        self,
        config: BoostingConfig,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        base_score: float,
        nodes,
    ):
        self.settings = config
        self.features = features
        self.labels = labels
        self.directions = constraints
        self.nodes = nodes
        self.scores = np.full(len(labels), base_score)
        bin_edges = np.quantile(
            features, np.arange(1, config.n_bins) / config.n_bins, axis=0
        )
        self.bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges.T, features.T)
            ]
        )

    def add_node(
        self,
        rows: np.ndarray,
        depth: int = 0,
        lower: float = -np.inf,
        upper: float = np.inf,
    ) -> int:
        """Grow a subtree for ``rows`` with leaf values bounded by ``lower`` and ``upper``; return its root index."""
        predicted = _sigmoid(self.scores[rows])
        residuals = self.labels[rows] - predicted
        hessians = predicted * (1 - predicted)
        value = (
            self.settings.learning_rate
            * self._step(residuals.sum(), hessians.sum(), lower, upper)[0]
        )
        node_index = len(self.nodes)
        self.nodes.append((0, 0.0, node_index, node_index, value))
        split = (
            self._best_split(rows, residuals, hessians, lower, upper)
            if depth < self.settings.max_depth
            else None
        )
        if split is None:
            self.scores[rows] += value
            return node_index
        feature, split_bin, midpoint = split
        goes_left = self.bins[feature, rows] <= split_bin
        column = self.features[rows, feature]
        threshold = (column[goes_left].max() + column[~goes_left].min()) / 2
        bounds = {0: (lower, upper), -1: (lower, midpoint), +1: (midpoint, upper)}
        left = self.add_node(
            rows[goes_left], depth + 1, *bounds[-self.directions[feature]]
        )
        right = self.add_node(
            rows[~goes_left], depth + 1, *bounds[self.directions[feature]]
        )
        self.nodes[node_index] = (feature, threshold, left, right, value)
        return node_index

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last bin of the left child, midpoint of the child values).

        Return None if no valid split has a gain above ``min_gain``.
        """
        bins = self.bins[:, rows]
        n_bins = self.settings.n_bins
        histograms = [
            [np.bincount(col, weights, n_bins) for col in bins]
            for weights in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = self._step(left[0], left[1], lower, upper)
        right_value, right_gain = self._step(right[0], right[1], lower, upper)
        gains = left_gain + right_gain - left_gain[:, -1:]
        gains[np.minimum(left[2], right[2]) < self.settings.min_leaf_rows] = -np.inf
        gains[(right_value - left_value) * self.directions[:, None] < 0] = -np.inf
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > self.settings.min_gain
            else None
        )

    def _step(
        self, residual: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf value, clipped to the bounds, and the resulting loss reduction."""
        value = np.clip(residual / (hessian + self.settings.l2), lower, upper)
        return value, residual * value - (hessian + self.settings.l2) * value**2 / 2


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2
