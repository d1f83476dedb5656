"""Jobs that monitor incoming batches for data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import drift
from basketcast.runtime import union_with_label
from basketcast.sources.inputs import DataFolder


def detect_drift(
    spark: SparkSession, data_dir: str, threshold: float = drift.DRIFT_THRESHOLD
) -> DataFrame:
    """Compare the historical and latest-batch mean quantities with the baseline to flag when retraining is needed."""
    data = DataFolder(spark, data_dir)
    scopes = {"history": data.purchases, "latest_batch": data.latest_batch}
    means = union_with_label(
        "scope",
        {name: drift.compute_quantity_means(lines) for name, lines in scopes.items()},
    )
    return drift.with_drift_flag(means, data.baseline_mean, threshold)


def items_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch's quantity distribution has drifted from the historical distribution."""
    return drift.compute_quantity_drift(DataFolder(spark, data_dir).transactions)


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's drift from the historical customer type, brand, category and package distributions."""
    data = DataFolder(spark, data_dir)
    return drift.compute_categorical_drift(data.transactions, data.dimensions)
