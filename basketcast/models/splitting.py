"""Histogram-based split finding for decision trees, using sums aggregated by node and bin.

The root has id 1, and node ``i`` has children ``2i`` and ``2i + 1``, regardless of where it is computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np

from basketcast.models.blocks import UNSEEN, FeatureGroup

MAX_DEPTH = 30

# ``bin`` is the node's split bin, or -1 for a leaf. ``merit`` is the split gain times the node weight.
NODE_DTYPE = np.dtype(
    [("id", "i4"), ("bin", "i4"), ("value", "f8"), ("count", "i8"), ("merit", "f4")]
)

_DRAW_BATCH_SIZE = 1 << 20
# Minimum mean run length at which it pays to aggregate consecutive rows with equal feature values.
_ROWS_PER_RUN = 3


class Bins:
    """A global index of the bins of all features: numeric features first, then categorical ones.

    A numeric split sends higher bins right. A categorical split sends only the matching bin right.
    A categorical feature's first bin holds unseen values; it has no vector position and is not a split candidate.
    """

    def __init__(self, thresholds: Sequence[np.ndarray], categories: Sequence[range]):
        self._thresholds = thresholds
        self._categories = categories
        self.n_numbers = len(thresholds)
        self.width = self.n_numbers + sum(map(len, categories))
        self.sizes = np.array(
            [len(splits) + 1 for splits in (*thresholds, *categories)]
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.is_category = self.feature >= self.n_numbers
        self.position = np.concatenate(
            [self.feature[~self.is_category], *([-1, *block] for block in categories)]
        )
        one_hot_thresholds = np.full(self.is_category.sum(), 0.5)
        self.threshold = np.concatenate(
            [*(np.append(splits, np.inf) for splits in thresholds), one_hot_thresholds]
        )

    def __len__(self) -> int:
        return len(self.feature)

    def of_side(self, group: FeatureGroup) -> np.ndarray:
        """Map each value in a feature group to its global bin index."""
        columns = [
            (
                np.searchsorted(self._thresholds[feature], values)
                if feature < self.n_numbers
                else np.where(
                    values == UNSEEN,
                    0,
                    values - self._categories[feature - self.n_numbers].start + 1,
                )
            )
            for feature, values in zip(group.features, group.values.T)
        ]
        return np.column_stack(columns).astype(np.int64) + self.starts[group.features]

    def goes_right(self, row_bins: np.ndarray, split: np.ndarray | int) -> np.ndarray:
        return np.where(self.is_category[split], row_bins == split, row_bins > split)


class SplitCriterion(Protocol):
    """Evaluates nodes from two sums over their rows. Each node samples ``n_drawn`` vector positions, or all if None."""

    max_depth: int
    n_drawn: int | None
    seed: int

    def may_split(self, sums: np.ndarray) -> np.ndarray: ...

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the impurity decrease, or negative infinity for an invalid split."""

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the value, row count and weight of each node."""


@dataclass(frozen=True)
class ClassificationCriterion:
    """Split criterion over per-class row counts. Counts are integers, so splits do not depend on summation order."""

    weights: tuple[float, float]
    criterion: str = "gini"
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    n_drawn: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.criterion not in ("gini", "entropy"):
            raise ValueError(f"unknown criterion {self.criterion!r}")

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        return (
            (sums[0] > 0)
            & (sums[1] > 0)
            & (sums[0] + sums[1] >= 2 * self.min_leaf_rows)
        )

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        (p_left, n_left, w_left), (p_right, n_right, w_right) = self.describe(
            left
        ), self.describe(right)
        weight = w_left + w_right
        if self.criterion == "gini":
            gain = 2 * w_left * w_right * ((p_left - p_right) / weight) ** 2
        else:
            child_entropy = (
                w_left * _binary_entropy(p_left) + w_right * _binary_entropy(p_right)
            ) / weight
            gain = _binary_entropy(self.describe(left + right)[0]) - child_entropy
        has_min_rows = np.minimum(n_left, n_right) >= self.min_leaf_rows
        has_min_weight = np.minimum(w_left, w_right) >= self.min_leaf_weight
        return np.where(
            has_min_rows & has_min_weight & (gain >= self.min_gain), gain, -np.inf
        )

    def describe(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positive_weight = sums[1] * self.weights[1]
        weight = sums[0] * self.weights[0] + positive_weight
        return positive_weight / weight, sums[0] + sums[1], weight


class Frontier:
    """Nodes waiting to be split, with their ``sums`` and the best split found so far for each."""

    def __init__(
        self, ids: np.ndarray, sums: np.ndarray, bins: Bins, rule: SplitCriterion
    ):
        if not 0 <= rule.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a tree's depth must be within 0 and {MAX_DEPTH}, not {rule.max_depth}"
            )
        self.ids = ids
        self.sums = sums
        self.bins = bins
        self.rule = rule
        self.is_open = (ids < 1 << rule.max_depth) & rule.may_split(sums)
        self.split = np.full(len(ids), -1)
        self._gain = np.full(len(ids), -np.inf)
        self._left = np.zeros(sums.shape)

    def __len__(self) -> int:
        return len(self.ids)

    def only(self, selection: np.ndarray) -> Frontier:
        return Frontier(
            self.ids[selection], self.sums[:, selection], self.bins, self.rule
        )

    def offer(self, node: np.ndarray, bin_idx: np.ndarray, sums: np.ndarray) -> None:
        """Update the best splits from non-empty bins, which must be sorted by node and bin. Ties keep the first split."""
        feature = self.bins.feature[bin_idx]
        is_category = self.bins.is_category[bin_idx]
        edges = np.r_[
            True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]), True
        ]
        is_valid = np.where(
            is_category,
            ~(edges[:-1] & edges[1:]) & (self.bins.position[bin_idx] >= 0),
            ~edges[1:],
        )
        if self.rule.n_drawn is not None:
            is_valid &= (
                self._tickets(self.ids[node], self.bins.position[bin_idx])
                <= self._last_tickets[node]
            )
        valid = np.flatnonzero(is_valid)
        bounds = np.flatnonzero(edges)
        segment = np.cumsum(edges)[valid]
        cum_sums = np.zeros((2, len(bin_idx) + 1))
        np.cumsum(sums, axis=1, out=cum_sums[:, 1:])
        offset = cum_sums.take(bounds[segment - 1], axis=1)
        total = cum_sums.take(bounds[segment], axis=1) - offset
        prefix = cum_sums.take(valid + 1, axis=1) - offset
        left = np.where(is_category[valid], total - sums.take(valid, axis=1), prefix)
        node = node[valid]
        gain = self.rule.gain(left, total - left)
        best_gain = self._gain.copy()
        np.maximum.at(best_gain, node, gain)
        best_idx = np.flatnonzero((gain == best_gain[node]) & (gain > self._gain[node]))
        best_idx = best_idx[np.diff(node[best_idx], prepend=-1) > 0]
        self.split[node[best_idx]], self._left[:, node[best_idx]] = (
            bin_idx[valid[best_idx]],
            left[:, best_idx],
        )
        self._gain = best_gain

    def children(self) -> Frontier:
        """Return the next frontier: the left and then the right child of each split node."""
        is_internal = self.split >= 0
        ids = 2 * self.ids[is_internal]
        left = self._left[:, is_internal]
        sums = np.stack([left, self.sums[:, is_internal] - left], axis=2).reshape(2, -1)
        return Frontier(
            np.column_stack([ids, ids + 1]).ravel(), sums, self.bins, self.rule
        )

    def nodes(self) -> np.ndarray:
        nodes = np.empty(len(self), NODE_DTYPE)
        nodes["value"], nodes["count"], weight = self.rule.describe(self.sums)
        nodes["id"], nodes["bin"], nodes["merit"] = (
            self.ids,
            self.split,
            np.maximum(self._gain, 0) * weight,
        )
        return nodes

    @cached_property
    def _last_tickets(self) -> np.ndarray:
        """Inclusive hash cutoff per node for feature subsampling, which keeps the ``n_drawn`` lowest-hash positions."""
        positions = np.arange(self.bins.width)
        kth = self.rule.n_drawn - 1
        batches = np.array_split(
            self.ids[:, None], len(self) * self.bins.width // _DRAW_BATCH_SIZE + 1
        )
        return np.concatenate(
            [
                np.partition(self._tickets(ids, positions), kth)[:, kth].copy()
                for ids in batches
            ]
        )

    def _tickets(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = ((ids << 32) + positions).astype(np.uint64) + np.uint64(
            self.rule.seed * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hashes = (hashes ^ (hashes >> shift)) * np.uint64(factor)
        return hashes


def grow_branches(frontier: Frontier, rows: np.ndarray) -> np.ndarray:
    """Grow a frontier's subtrees from all its rows (``node``, ``codes``, ``target``, ``n``) and return their nodes.

    A code is a bin index within its feature. A feature that is constant in a node is skipped for its descendants.
    Features that are constant over consecutive rows, such as the weeks of one pair, are counted once per run.
    """
    bins = frontier.bins
    levels = []
    codes = rows["codes"].T.copy()
    node, row, target, n = (
        rows["node"].astype(np.int64),
        np.arange(len(rows)),
        rows["target"],
        rows["n"],
    )
    has_long_runs, run_ids = _find_feature_runs(codes)
    varies = np.ones((len(codes), len(frontier)), bool)
    while len(frontier):
        active = np.flatnonzero((node >= 0) & frontier.is_open[node])
        node, row, target, n = per_row = [
            column.take(active) for column in (node, row, target, n)
        ]
        varies &= frontier.is_open
        per_run = (
            _aggregate_runs(*per_row, run_ids.take(row))
            if varies[has_long_runs].any()
            else per_row
        )
        for feature in np.flatnonzero(varies.any(axis=1)):
            columns, n_bins = (
                per_run if has_long_runs[feature] else per_row
            ), bins.sizes[feature]
            is_selected = varies[feature].take(columns[0])
            if 4 * np.count_nonzero(is_selected) < 3 * len(is_selected):
                selected = np.flatnonzero(is_selected)
                columns = [column.take(selected) for column in columns]
            keys = columns[0] * n_bins + codes[feature].take(columns[1])
            keys, sums = _class_counts(keys, len(frontier) * n_bins, *columns[2:])
            node_idx = keys // n_bins
            frontier.offer(
                node_idx, keys - node_idx * n_bins + bins.starts[feature], sums
            )
            varies[feature] = np.bincount(node_idx, minlength=len(frontier)) > 1
        levels.append(frontier.nodes())
        node = _route_to_children(frontier, node, row, codes)
        frontier, varies = frontier.children(), varies[:, frontier.split >= 0].repeat(
            2, axis=1
        )
    return np.concatenate(levels)


def _route_to_children(
    frontier: Frontier, node: np.ndarray, row: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return each row's node index in the next frontier, or a negative value if the row has reached a leaf."""
    bins, split = frontier.bins, frontier.split
    feature = bins.feature[split]
    is_category = bins.is_category[split]
    split_code = (split - bins.starts[feature]).astype(codes.dtype).take(node)
    row_code = codes.ravel().take((feature * codes.shape[1]).take(node) + row)
    goes_right = np.where(
        is_category.take(node), row_code == split_code, row_code > split_code
    )
    return (
        np.where(split >= 0, 2 * np.cumsum(split >= 0) - 2, -2).take(node) + goes_right
    )


def _find_feature_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features that are constant over long runs of rows, and each row's run id."""
    changes = codes[:, 1:] != codes[:, :-1]
    has_long_runs = np.zeros(len(codes), bool)
    is_run_end = np.zeros(changes.shape[1], bool)
    for feature in np.argsort(
        [np.count_nonzero(feature_changes) for feature_changes in changes]
    ):
        if np.count_nonzero(is_run_end | changes[feature]) * _ROWS_PER_RUN <= len(
            is_run_end
        ):
            has_long_runs[feature] = True
            is_run_end |= changes[feature]
    return has_long_runs, np.cumsum(np.r_[False, is_run_end], dtype=np.int32)


def _aggregate_runs(
    node: np.ndarray,
    row: np.ndarray,
    target: np.ndarray,
    n: np.ndarray,
    run_ids: np.ndarray,
) -> list[np.ndarray]:
    """Aggregate consecutive rows with the same run and node into one ``(node, row, target, n)`` entry per class."""
    starts = np.flatnonzero(
        np.r_[True, (node[1:] != node[:-1]) | (run_ids[1:] != run_ids[:-1])]
    )
    n_positive = np.add.reduceat(n * target, starts)
    counts = np.column_stack(
        [np.add.reduceat(n, starts) - n_positive, n_positive]
    ).ravel()
    nonzero = np.flatnonzero(counts > 0)
    first_idx = starts.take(nonzero >> 1)
    return [
        node.take(first_idx),
        row.take(first_idx),
        nonzero & 1,
        counts.take(nonzero),
    ]


def _class_counts(
    keys: np.ndarray, n_keys: int, target: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their per-class row counts. Sparse keys use sort-based aggregation."""
    if n_keys <= 2 * len(keys):
        sums = np.bincount(keys + n_keys * target, n, 2 * n_keys).reshape(2, -1)
        unique_keys = np.flatnonzero(sums[0] + sums[1] > 0)
        return unique_keys, sums.take(unique_keys, axis=1)
    bits = int(n.max()).bit_length()
    packed = np.sort((2 * keys + target) << bits | n)
    keys = packed >> bits + 1
    is_new_key = np.r_[True, keys[1:] != keys[:-1]]
    unique_keys = keys[is_new_key]
    flat_idx = np.cumsum(is_new_key) - 1 + len(unique_keys) * (packed >> bits & 1)
    return unique_keys, np.bincount(
        flat_idx, packed & (1 << bits) - 1, 2 * len(unique_keys)
    ).reshape(2, -1)


def _binary_entropy(probability: np.ndarray) -> np.ndarray:
    return -sum(
        p * np.log2(np.maximum(p, np.finfo(float).tiny))
        for p in (probability, 1 - probability)
    )
