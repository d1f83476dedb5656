"""Cumulative sums and order statistics over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from basketcast.runtime import materialise, compute_task_count

SINGLE_WINDOW_ROWS = 100_000


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    weight: Column,
    *,
    order_by: Sequence[str],
    n_rows: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over the preceding rows in each group.

    ``order_by`` must be unique within a group, and ``n_rows`` is an upper bound on the row count of ``df``.
    A window processes each group in a single task, so a plain window is used only for small inputs. Larger
    inputs are range-partitioned, summed within each partition and offset by the preceding partitions' totals.
    """
    if n_rows <= SINGLE_WINDOW_ROWS:
        return df.withColumn(name, _exclusive_cumsum(weight, group_by, order_by))
    partitioned = df.repartitionByRange(
        compute_task_count(df.sparkSession, n_rows), *group_by, *order_by
    )
    # Range boundaries are sampled, so materialise to ensure both uses below see the same partitioning.
    partitioned = materialise(partitioned.withColumn("_range", spark_partition_id()))
    partition_keys = [*group_by, "_range"]
    totals = partitioned.groupBy(*partition_keys).agg(F.sum(weight).alias("_weight"))
    offsets = totals.select(
        *partition_keys,
        _exclusive_cumsum(col("_weight"), group_by, ["_range"]).alias("_offset"),
    )
    local_sums = partitioned.withColumn(
        "_within", _exclusive_cumsum(weight, partition_keys, order_by)
    )
    return local_sums.join(offsets, partition_keys).select(
        *df.columns, (col("_offset") + col("_within")).alias(name)
    )


def value_at(position: Column, value: str, before: str, weight: str) -> Column:
    """Build an aggregate for the value at a zero-based sorted position, counting each value ``weight`` times."""
    return F.max(
        when(
            (col(before) <= position) & (position < col(before) + col(weight)),
            col(value),
        )
    )


def _exclusive_cumsum(
    weight: Column, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_window), lit(0))
