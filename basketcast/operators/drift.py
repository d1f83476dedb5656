"""Detect drift between new data and the model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from basketcast.functions.values import is_positive, total
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.ordering import value_at, with_exclusive_cumsum
from basketcast.operators.sales import filter_sales
from basketcast.runtime import materialise, union_all

# Retrain the model when the mean quantity shifts by more than this many items.
DRIFT_THRESHOLD = 0.1

CATEGORICAL_DRIFT_ATTRIBUTES = {
    "customer_id": ["customer_type"],
    "product_id": ["brand", "category", "package"],
}


def positive_quantity() -> Column:
    """Return the quantity if positive, otherwise null. Incomplete order lines still count towards drift."""
    return when(is_positive(col("items")), col("items"))


def compute_quantity_means(lines: DataFrame, *group_by: str) -> DataFrame:
    """Compute the count (``n_rows``) and mean (``new_mean``) of positive order quantities."""
    quantity = positive_quantity()
    return lines.groupBy(*group_by).agg(
        count(quantity).alias("n_rows"), avg(quantity).alias("new_mean")
    )


def has_drifted(
    baseline_mean: float | None,
    new_mean: float | None,
    threshold: float = DRIFT_THRESHOLD,
) -> bool:
    """Check the mean for drift. A missing baseline counts as drift so the first run trains; missing new data does not."""
    return baseline_mean is None or (
        new_mean is not None and abs(new_mean - baseline_mean) > threshold
    )


def with_drift_flag(
    means: DataFrame, baseline_mean: float | None, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Apply the ``has_drifted`` rule to each row returned by ``compute_quantity_means``."""
    baseline = lit(baseline_mean).cast("double")
    delta = F.abs(col("new_mean") - baseline)
    return means.select(
        *(name for name in means.columns if name != "new_mean"),
        baseline.alias("old_mean"),
        "new_mean",
        delta.alias("delta"),
        coalesce(delta > threshold, baseline.isNull()).alias("drift"),
    )


def compute_quantity_drift(transactions: DataFrame) -> DataFrame:
    """Compute each batch's quantity mean, stddev, median and exact Kolmogorov-Smirnov distance from history.

    The largest difference between two empirical CDFs occurs at or just before a step of either one, so it is
    enough to compare them at and just below the batch's distinct values.
    """
    positive_lines = transactions.where(is_positive(col("items")))
    counts = materialise(
        positive_lines.groupBy("batch_no", "items").agg(count("*").alias("n"))
    )
    is_history = isnull("batch_no")
    n = col("n")
    items = col("items")
    n_counts, n_history = counts.agg(count("*"), total(when(is_history, n))).first()

    history = counts.groupBy("items").agg(total(when(is_history, n)).alias("old_n"))
    history = with_exclusive_cumsum(
        history, "old_before", col("old_n"), order_by=["items"], n_rows=n_counts
    )
    batch_counts = counts.where(~is_history)
    batch_stats = batch_counts.groupBy("batch_no").agg(
        F.sum(n).alias("n_rows"), (F.sum(n * items) / F.sum(n)).alias("mean_items")
    )
    cumulative_counts = with_exclusive_cumsum(
        batch_counts,
        "before",
        n,
        group_by=["batch_no"],
        order_by=["items"],
        n_rows=n_counts,
    )

    batch_size = col("n_rows")
    n_below = col("before")
    n_history_below = col("old_before")
    cdf_diff_below = F.abs(
        n_below / batch_size - try_divide(n_history_below, lit(n_history))
    )
    cdf_diff_at = F.abs(
        (n_below + n) / batch_size
        - try_divide(n_history_below + col("old_n"), lit(n_history))
    )
    median_low, median_high = (
        value_at(shiftright(bound, 1), "items", "before", "n")
        for bound in (batch_size - 1, batch_size)
    )
    by_batch = (
        cumulative_counts.join(batch_stats, "batch_no")
        .join(history, "items")
        .groupBy("batch_no", "n_rows", "mean_items")
    )
    return by_batch.agg(
        sqrt(F.sum(n * (items - col("mean_items")) ** 2) / batch_size).alias(
            "stddev_items"
        ),
        (median_low / 2 + median_high / 2).alias("median_items"),
        F.max(greatest(cdf_diff_below, cdf_diff_at)).alias("ks_distance"),
    )


def compute_categorical_drift(
    transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute the total variation distance from the historical sales distribution, per batch and attribute."""
    counts = materialise(_count_sales_by_attribute(transactions, dimensions))
    totals = counts.groupBy("batch_no", "attribute").agg(F.sum("n").alias("n_rows"))
    is_history = isnull("batch_no")
    history_counts = counts.where(is_history).select(
        "attribute", "is_missing", "value", col("n").alias("old_n")
    )
    history_totals = totals.where(is_history).select(
        "attribute", col("n_rows").alias("old_rows")
    )
    joined = (
        counts.where(~is_history)
        .join(history_counts, ["attribute", "is_missing", "value"], "left")
        .join(totals, ["batch_no", "attribute"])
        .join(history_totals, "attribute", "left")
    )
    # Both distributions sum to 1, so half the L1 distance equals the sum of the positive differences.
    share_diff = col("n") / col("n_rows") - coalesce("old_n", lit(0)) / col("old_rows")
    return joined.groupBy("batch_no", "attribute", "n_rows").agg(
        F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)).alias("distance"),
        count_if(isnull("old_n") & ~col("is_missing")).alias("n_new_values"),
    )


def _count_sales_by_attribute(
    transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count sales per batch and attribute value, pre-aggregating by id before joining the dimensions."""
    by_id = filter_sales(transactions).groupingSets(
        [["batch_no", key] for key in CATEGORICAL_DRIFT_ATTRIBUTES],
        "batch_no",
        *CATEGORICAL_DRIFT_ATTRIBUTES,
    )
    counts = materialise(by_id.count())
    attribute_counts = union_all(
        dimensions.describe(
            counts.where(isnotnull(key)).select("batch_no", key, "count"),
            key,
            attributes,
        )
        for key, attributes in CATEGORICAL_DRIFT_ATTRIBUTES.items()
    )
    return attribute_counts.groupBy("batch_no", "attribute", "is_missing", "value").agg(
        F.sum("count").alias("n")
    )
