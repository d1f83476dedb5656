"""Encoded training rows, packed into compact blocks for iterative model fitting.

Each row combines customer, product and week features. A block dictionary-encodes each of these feature groups, so a
row takes about five bytes and each pass can aggregate by group before aggregating by feature.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from basketcast.functions.weekbits import BLOCK_BITS, BLOCK_WEEKS
from basketcast.runtime import scratch_folder
from basketcast.shipping import ship_package

BLOCK_ROWS = 130_000
UNSEEN = -1.0

_LARGE_CELL_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class FeatureGroup:
    """Dictionary-encoded ``features``: ``values`` holds the distinct combinations and ``of_row`` each row's index."""

    features: list[int]
    values: np.ndarray
    of_row: np.ndarray

    @classmethod
    def of(cls, features: list[int], columns: list[np.ndarray]) -> FeatureGroup:
        changes = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in columns]
        )
        run_starts = np.flatnonzero(np.r_[True, changes])
        run_codes = np.zeros(len(run_starts), np.int64)
        for column in columns:
            codes, uniques = pd.factorize(column[run_starts])
            run_codes = pd.factorize(run_codes * len(uniques) + codes)[0]
        representative_rows = np.empty(run_codes.max() + 1, np.int64)
        representative_rows[run_codes] = run_starts
        row_codes = np.repeat(
            downcast_unsigned(run_codes), np.diff(run_starts, append=len(columns[0]))
        )
        return cls(
            features,
            np.column_stack([column[representative_rows] for column in columns]),
            row_codes,
        )


@dataclass(frozen=True)
class Block:
    """A batch of training rows, each with a ``target`` and a count ``n`` of the panel rows it represents."""

    sides: list[FeatureGroup]
    target: np.ndarray
    n: np.ndarray

    def weights(self, class_weights: tuple[float, float]) -> np.ndarray:
        return np.take(class_weights, self.target) * self.n


@dataclass(frozen=True)
class BlockTable:
    """A table with one serialised item per row in its binary ``block`` column, deserialised in tasks by ``read``."""

    table: DataFrame
    read: Callable[[pa.Buffer], Any] = pickle.loads

    def map(self, transform: Callable[[Any], Any]) -> BlockTable:
        read = self.read
        return BlockTable(self.table, lambda buffer: transform(read(buffer)))

    def by_task(
        self,
        partition_fn: Callable[[Iterator[Any]], Iterator[dict[str, list]]],
        schema: str,
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition's items and return the resulting columns as a DataFrame."""
        read = self.read

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                pa.record_batch,
                partition_fn(
                    read(cell.as_buffer())
                    for batch in batches
                    for cell in batch["block"]
                ),
            )

        return self.table.mapInArrow(process_partition, schema)

    @contextmanager
    def written(self) -> Iterator[BlockTable]:
        """Checkpoint the items to a scratch directory and yield a cached table that is valid within the context."""
        spark = self.table.sparkSession
        table = self.by_task(
            lambda items: ({"block": [pickle.dumps(item, 5)]} for item in items),
            "block binary",
        )
        with scratch_folder(spark) as scratch_dir:
            table.write.options(**_LARGE_CELL_WRITE_OPTIONS).parquet(scratch_dir)
            with _cache_blocks(
                spark.read.schema(table.schema).parquet(scratch_dir)
            ) as blocks:
                yield blocks


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def codes_to_doubles(code_columns: Sequence[str]) -> list[Column]:
    """Cast encoded feature columns to double, replacing nulls with ``UNSEEN``."""
    return [
        coalesce(col(name).cast("double"), lit(UNSEEN)).alias(name)
        for name in code_columns
    ]


def pack_blocks(
    df: DataFrame,
    code_columns: Sequence[str],
    feature_groups: list[list[int]],
    n_rows: int,
) -> AbstractContextManager[BlockTable]:
    """Pack rows into blocks, cached within the context. Each feature group lists indices into ``code_columns``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for table in _tables(batches, len):
            *columns, target, n = (column.to_numpy() for column in table.columns)
            yield Block(
                [
                    FeatureGroup.of(group, [columns[f] for f in group])
                    for group in feature_groups
                ],
                downcast_unsigned(target),
                downcast_unsigned(n),
            )

    return _distribute_blocks(
        df.select(*codes_to_doubles(code_columns), "target", "n"), pack, n_rows
    )


def pack_grid_blocks(
    grid: DataFrame,
    code_columns: Sequence[str],
    feature_groups: list[list[int]],
    n_rows: int,
    codes_by_week: dict[int, list[float]],
) -> AbstractContextManager[BlockTable]:
    """Like ``pack_blocks``, but expand an encoded grid into weekly rows, reading each pair's codes only once.

    ``codes_by_week`` maps week numbers to the codes of the one feature group that is missing from the grid.
    """
    static_columns = [name for name in code_columns if name in grid.columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for table in _tables(
            batches, lambda batch: np.count_nonzero(_unpack_bits(batch["weeks"]))
        ):
            bit_indices = np.flatnonzero(_unpack_bits(table["weeks"]))
            encoded_groups = []
            pair_indices = bit_indices >> BLOCK_BITS
            for group in feature_groups:
                if code_columns[group[0]] in static_columns:
                    pair_features = FeatureGroup.of(
                        group, [table[code_columns[f]].to_numpy() for f in group]
                    )
                    encoded_groups.append(
                        FeatureGroup(
                            group,
                            pair_features.values,
                            pair_features.of_row[pair_indices],
                        )
                    )
                else:
                    row_codes, weeks = pd.factorize(
                        table["block"].to_numpy()[pair_indices] * BLOCK_WEEKS
                        + bit_indices % BLOCK_WEEKS
                    )
                    encoded_groups.append(
                        FeatureGroup(
                            group,
                            np.array([codes_by_week[week] for week in weeks]),
                            downcast_unsigned(row_codes),
                        )
                    )
            yield Block(
                encoded_groups,
                _unpack_bits(table["bought"])[bit_indices].astype(np.uint8),
                np.ones(len(bit_indices), np.uint8),
            )

    return _distribute_blocks(
        grid.select(*codes_to_doubles(static_columns), "block", "weeks", "bought"),
        pack,
        n_rows,
    )


def sum_over_blocks(
    blocks: BlockTable, block_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum the arrays that ``block_fn`` returns for all items, collecting one partial sum per partition."""

    def sum_partition(arrays: Iterator[np.ndarray]) -> Iterator[dict[str, list]]:
        if (first := next(arrays, None)) is not None:
            yield {"total": [pickle.dumps(reduce(operator.add, arrays, first))]}

    return sum(
        pickle.loads(row.total)
        for row in blocks.map(block_fn).by_task(sum_partition, "total binary").collect()
    )


def _distribute_blocks(
    df: DataFrame,
    pack: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]],
    n_rows: int,
) -> AbstractContextManager[BlockTable]:
    spark = df.sparkSession
    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / BLOCK_ROWS) + 1
    )

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(pack(batches)):
            block_key = {"task": [TaskContext.get().partitionId()], "number": [index]}
            yield pa.record_batch(block_key | {"block": [pickle.dumps(block)]})

    ship_package(spark)
    table = df.mapInArrow(serialise_blocks, "task bigint, number bigint, block binary")
    repartitioned = table.repartitionById(
        n_partitions, ((col("task") + col("number")) % n_partitions).cast("int")
    )
    return _cache_blocks(
        repartitioned.sortWithinPartitions("task", "number").select("block")
    )


@contextmanager
def _cache_blocks(table: DataFrame) -> Iterator[BlockTable]:
    cached = table.persist()
    try:
        yield BlockTable(cached)
    finally:
        cached.unpersist()


def _unpack_bits(bitmaps: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack bitmaps into a flat boolean array, least significant bit first."""
    return np.unpackbits(
        bitmaps.to_numpy().astype("<i8").view(np.uint8), bitorder="little"
    ).view(bool)


def _tables(
    batches: Iterator[pa.RecordBatch], count_rows: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += count_rows(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)
