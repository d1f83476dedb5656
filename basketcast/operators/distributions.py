"""Histograms and kernel density estimates, as tables for plotting.

Both take value counts (``measure``, ``value`` and ``n``), so their cost scales with the number of distinct
values rather than the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    exp,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from basketcast.runtime import materialise, union_all

VALUE_TYPE = "decimal(24, 6)"
NEGLIGIBLE_DENSITY = 1e-12


def value_counts(measures: dict[str, DataFrame]) -> DataFrame:
    """Count the values in each named single-column DataFrame. Values are cast to decimal for exact bin edges."""
    values = union_all(
        df.select(lit(name).alias("measure"), df[0].cast(VALUE_TYPE).alias("value"))
        for name, df in measures.items()
    )
    return materialise(
        values.dropna().groupBy("measure", "value").agg(count("*").alias("n"))
    )


def compute_histogram(counts: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram per measure, keeping empty bins. The last bin includes the maximum.

    If all values are equal, the range is padded by 0.5 on each side.
    """
    padding = when(F.min("value") == F.max("value"), expr("0.5")).otherwise(0)
    ranges = counts.groupBy("measure").agg(
        (F.min("value") - padding).alias("start"),
        (F.max("value") - F.min("value") + padding + padding).alias("span"),
    )
    bin_index = call_function(
        "div", (col("value") - col("start")) * n_bins, col("span")
    )
    bin_no = least(bin_index + 1, lit(n_bins)).cast("int")
    bin_counts = (
        counts.join(ranges, "measure")
        .groupBy("measure", bin_no.alias("bin"))
        .agg(F.sum("n").alias("n"))
    )

    edges = [
        (
            (col("start") * n_bins + col("span") * edge_index).cast("double") / n_bins
        ).alias(name)
        for name, edge_index in (("lo", col("bin") - 1), ("hi", col("bin")))
    ]
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(n_bins)))).select(
        "measure", "bin", *edges
    )
    return all_bins.join(bin_counts, ["measure", "bin"], "left").fillna(0, ["n"])


def estimate_kernel_density(counts: DataFrame, n_points: int = 200) -> DataFrame:
    """Estimate Gaussian kernel density at evenly spaced points in each measure's range, using Scott's bandwidth.

    A measure with a single distinct value has zero variance and produces no rows.
    """
    value = col("value").cast("double")
    n = col("n")
    means = counts.groupBy("measure").agg((F.sum(value * n) / F.sum(n)).alias("mean"))
    stddev = sqrt(try_divide(F.sum(n * (value - col("mean")) ** 2), F.sum(n) - 1))
    stats = counts.join(means, "measure").groupBy("measure")
    stats = stats.agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (stddev * F.sum(n) ** -0.2).alias("bandwidth"),
    )
    min_value = col("lowest")
    max_value = col("highest")
    bandwidth = col("bandwidth")

    terms = counts.join(stats.where(min_value < max_value), "measure")
    terms = terms.withColumn("point_no", explode(sequence(lit(1), lit(n_points))))
    terms = terms.withColumn(
        "x",
        min_value + (max_value - min_value) * (col("point_no") - 1) / (n_points - 1),
    )
    kernel = exp(-(((col("x") - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    density = F.sum(n * kernel) / F.sum(n)
    return terms.groupBy("measure", "point_no", "x").agg(
        when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
    )
