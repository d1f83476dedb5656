"""Fitted trees stored as flat arrays, which are broadcast once even with millions of nodes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    exp,
    expr,
    inline,
    rint,
    struct,
    when,
)

from basketcast.models.blocks import codes_to_doubles
from basketcast.models.preparation import FeaturePreprocessor
from basketcast.models.splitting import Bins
from basketcast.shipping import ship_package
from basketcast.sources import files

LEAF_DIGITS = 9
METADATA_FILE = "trees.json"

# Batch sizes: nodes saved or loaded per job, and nodes written per task.
NODES_PER_JOB = 1_000_000
NODES_PER_TASK = 125_000

_NODE_FIELD_EXPRS = {
    "left": "leftChild",
    "position": "split.featureIndex",
    "threshold": "split.leftCategoriesOrThreshold[0]",
    "value": "prediction",
    "count": "rawCount",
}


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A single tree whose leaves hold probabilities, or boosted trees whose leaf values sum to half the log-odds.

    A row goes to node ``left`` if its feature vector is at most ``threshold`` at ``position``, else to ``left + 1``.
    Leaves have -1 in ``left`` and ``position``. ``numNodes``, ``featureImportances`` and saved columns use MLlib names.
    """

    left: np.ndarray
    position: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    count: np.ndarray
    roots: list[int]
    featureImportances: list[float]
    is_boosted: bool

    @classmethod
    def of(
        cls, trees: Sequence[np.ndarray], bins: Bins, is_boosted: bool = False
    ) -> TreeEnsemble:
        """Build an ensemble. Each tree's nodes must be sorted by id, so that children follow their parents' order."""
        roots = np.cumsum([0, *map(len, trees[:-1])]).tolist()
        left = np.concatenate(
            [
                root + 2 * np.cumsum(tree["bin"] >= 0) - 1
                for root, tree in zip(roots, trees)
            ]
        )
        bin_idx, value, count, gain = (
            np.hstack([t[name] for t in trees])
            for name in ("bin", "value", "count", "merit")
        )
        is_internal = bin_idx >= 0
        left, position = (
            np.where(is_internal, column, -1).astype(np.int32)
            for column in (left, bins.position[bin_idx])
        )
        feature_gains = np.bincount(
            position[is_internal], gain[is_internal], bins.width
        )
        importances = (feature_gains / (feature_gains.sum() or 1)).tolist()
        return cls(
            left,
            position,
            np.where(is_internal, bins.threshold[bin_idx], 0.0),
            value,
            count,
            roots,
            importances,
            is_boosted,
        )

    @property
    def numNodes(self) -> int:
        return len(self.left)

    def probability(self, preprocessor: FeaturePreprocessor) -> Column:
        """Return the purchase probability for rows encoded by ``preprocessor``."""
        traverser = self._walk(preprocessor)
        roots = self.roots

        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            features = np.column_stack([column.to_numpy() for column in columns])
            return pa.array(
                sum(
                    traverser.leaf_values(features, np.full(len(features), root))
                    for root in roots
                )
            )

        raw_score = arrow_udf(sum_leaf_values, "double")(
            *codes_to_doubles(list(preprocessor.code_columns.values()))
        )
        return self.as_probability(raw_score)

    def swapped_totals(
        self, preprocessor: FeaturePreprocessor, swap_cols: Sequence[str]
    ) -> Column:
        """Return each row's sum of leaf values, then that sum with each feature in turn replaced from ``swap_cols``.

        Each variant reuses the row's decision path and is only traversed from the first split where they diverge.
        """
        traverser = self._walk(preprocessor)
        roots = self.roots

        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            features, replacements = np.hsplit(
                np.column_stack([column.to_numpy() for column in columns]), 2
            )
            totals = sum(
                traverser.swapped_leaf_values(
                    features.copy(), replacements.copy(), root
                )
                for root in roots
            )
            return pa.ListArray.from_arrays(
                np.arange(len(features) + 1, dtype=np.int32) * totals.shape[1],
                totals.ravel(),
            )

        return arrow_udf(sum_leaf_values, "array<double>")(
            *codes_to_doubles([*preprocessor.code_columns.values(), *swap_cols])
        )

    def as_probability(self, raw_score: Column) -> Column:
        """Convert a sum of leaf values to a purchase probability."""
        if self.is_boosted:
            return 1 / (1 + exp(-2 * raw_score))
        # Round so that floating-point error in the weights cannot flip the prediction of a 50/50 leaf.
        return rint(raw_score * 10**LEAF_DIGITS) / 10**LEAF_DIGITS

    def save(self, path: str) -> None:
        """Write the nodes to a ``data`` table in a new folder."""
        spark = SparkSession.active()
        split = col("position").alias("featureIndex"), array("threshold").alias(
            "leftCategoriesOrThreshold"
        )
        for start in range(0, self.numNodes, NODES_PER_JOB):
            ids = np.arange(
                start, min(start + NODES_PER_JOB, self.numNodes), dtype=np.int32
            )
            columns = {"id": ids} | {
                name: getattr(self, name)[ids] for name in _NODE_FIELD_EXPRS
            }
            offsets = pa.array(
                [*range(0, len(ids), NODES_PER_TASK), len(ids)], pa.int32()
            )
            chunks = pa.table(
                {
                    name: pa.ListArray.from_arrays(offsets, column)
                    for name, column in columns.items()
                }
            )
            spark.createDataFrame(chunks).select(inline(arrays_zip(*columns))).select(
                "id",
                col("value").alias("prediction"),
                col("count").alias("rawCount"),
                col("left").alias("leftChild"),
                when(col("left") >= 0, col("left") + 1)
                .otherwise(-1)
                .alias("rightChild"),
                struct(*split).alias("split"),
            ).write.parquet(f"{path}/data", mode="append" if start else "error")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in (*_NODE_FIELD_EXPRS, "_shared")
        }
        files.write_record(
            spark, f"{path}/{METADATA_FILE}", metadata | {"n_nodes": self.numNodes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        metadata, nodes = files.read_record(
            spark, f"{path}/{METADATA_FILE}"
        ), spark.read.parquet(f"{path}/data")
        nodes = nodes.select(
            "id",
            *(expr(column).alias(name) for name, column in _NODE_FIELD_EXPRS.items()),
        )
        table = pa.concat_tables(
            nodes.where(col("id").between(start, start + NODES_PER_JOB - 1))
            .toArrow()
            .sort_by("id")
            for start in range(0, metadata.pop("n_nodes"), NODES_PER_JOB)
        )
        return cls(*(table[name].to_numpy() for name in _NODE_FIELD_EXPRS), **metadata)

    def _walk(self, preprocessor: FeaturePreprocessor) -> _TreeTraverser:
        ship_package(SparkSession.active())
        feature_by_position = np.repeat(
            np.arange(len(preprocessor.blocks)),
            list(map(len, preprocessor.blocks.values())),
        )
        return _TreeTraverser(
            self._shared, feature_by_position, len(preprocessor.scalings)
        )

    @cached_property
    def _shared(self) -> Broadcast:
        """Broadcast arrays for scoring, about 13 bytes per node. Leaves store their value in the threshold slot."""
        position = self.position.astype(
            np.min_scalar_type(-2 - int(self.position.max()))
        )
        value_or_threshold = np.where(self.left < 0, self.value, self.threshold)
        return SparkSession.active().sparkContext.broadcast(
            (self.left, position, value_or_threshold)
        )


@dataclass(frozen=True)
class _TreeTraverser:
    """Traverses broadcast trees within a task. ``features`` arguments have shape ``(n_rows, n_features)``."""

    nodes: Broadcast
    feature_at: np.ndarray
    n_numbers: int

    def leaf_values(
        self,
        features: np.ndarray,
        node: np.ndarray,
        on_step: Callable[..., None] | None = None,
    ) -> np.ndarray:
        """Return the leaf value that each row reaches from its starting ``node``, calling ``on_step`` at every step."""
        (left, position, value_or_threshold), rows, values = (
            self.nodes.value,
            np.arange(len(features)),
            np.empty(len(features)),
        )
        while len(rows):
            split_pos = position.take(node).astype(np.intp)
            if len(finished := np.flatnonzero(split_pos < 0)):
                values[rows.take(finished)] = value_or_threshold.take(
                    node.take(finished)
                )
                active = np.flatnonzero(split_pos >= 0)
                rows = rows.take(active)
                node = node.take(active)
                split_pos = split_pos.take(active)
            threshold = value_or_threshold.take(node)
            left_child = left.take(node).astype(np.intp)
            goes_right = self._goes_right(features, rows, split_pos, threshold)
            if on_step:
                on_step(rows, split_pos, threshold, left_child, goes_right)
            node = left_child + goes_right
        return values

    def swapped_leaf_values(
        self, features: np.ndarray, replacements: np.ndarray, root: int
    ) -> np.ndarray:
        """Return each row's original leaf value, followed by one leaf value per replaced feature."""
        divergence = np.full(features.shape, -1)

        def record_first_divergence(
            rows, split_pos, threshold, left_child, goes_right
        ) -> None:
            flipped = np.flatnonzero(
                self._goes_right(replacements, rows, split_pos, threshold) != goes_right
            )
            idx = rows.take(flipped), self.feature_at.take(split_pos.take(flipped))
            divergence[idx] = np.where(
                divergence[idx] < 0,
                left_child.take(flipped) + ~goes_right.take(flipped),
                divergence[idx],
            )

        baseline = self.leaf_values(
            features, np.full(len(features), root), record_first_divergence
        )
        values = baseline[:, None].repeat(features.shape[1] + 1, axis=1)
        for feature, node in enumerate(divergence.T):
            rows = np.flatnonzero(node >= 0)
            swapped = features.take(rows, axis=0)
            swapped[:, feature] = replacements[rows, feature]
            values[rows, feature + 1] = self.leaf_values(swapped, node[rows])
        return values

    def _goes_right(
        self,
        features: np.ndarray,
        rows: np.ndarray,
        split_pos: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        values = features.ravel().take(
            rows * features.shape[1] + self.feature_at.take(split_pos)
        )
        is_numeric = split_pos < self.n_numbers
        return is_numeric & (values > threshold) | ~is_numeric & (values == split_pos)


def prune_redundant_splits(nodes: np.ndarray) -> np.ndarray:
    """Collapse every subtree whose leaves all predict the same class into a single leaf."""
    nodes, internal = nodes.copy(), np.flatnonzero(nodes["bin"] >= 0)
    left = 2 * np.arange(len(internal)) + 1
    prediction = nodes["value"].round(LEAF_DIGITS) > 0.5
    is_leaf = nodes["bin"] < 0
    keep_mask = np.ones(len(nodes), bool)
    while (
        prunable := ~is_leaf[internal]
        & is_leaf[left]
        & is_leaf[left + 1]
        & (prediction[left] == prediction[left + 1])
    ).any():
        is_leaf[internal[prunable]] = True
        keep_mask[left[prunable]] = keep_mask[left[prunable] + 1] = False
    nodes["bin"][is_leaf] = -1
    return nodes[keep_mask]
