"""Data quality checks on raw order lines.

Lines are pre-aggregated by customer-product pair before joining the dimension tables, so wholesale customers
and large numbers of duplicate lines do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from basketcast.functions.dates import week_start
from basketcast.functions.values import finite_or_null, total
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.joins import lookup_join
from basketcast.operators.sales import incomplete_reason
from basketcast.sources.names import BATCH_FILE
from basketcast.sources.schemas import PAIR_KEY, PURCHASES


def run_history_checks(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per check with the number of failing lines. A line may fail several checks."""
    items = finite_or_null("items")
    line_checks = {
        "null_customer": _count_lines_where(isnull("customer_id")),
        "null_product": _count_lines_where(isnull("product_id")),
        "null_order": _count_lines_where(isnull("order_id")),
        "null_date": _count_lines_where(isnull("purchase_date")),
        "missing_items": _count_lines_where(items.isNull()),
        "negative_items": _count_lines_where(items < 0),
        "zero_items": _count_lines_where(items == 0),
        "repeated_row": total(col("n_rows") - 1),
    }
    line_counts = lines.groupBy(*PURCHASES).agg(count("*").alias("n_rows"))
    by_pair = line_counts.groupBy(*PAIR_KEY).agg(
        _sum("n_rows"), *(expr.alias(name) for name, expr in line_checks.items())
    )
    counts = _flag_unknown_ids(by_pair, dimensions).agg(
        *map(_sum, ["n_rows", *line_checks]),
        *(
            _count_lines_where(col(name)).alias(name)
            for name in ("unknown_customer", "unknown_product")
        ),
    )
    results = counts.unpivot("n_rows", None, "check_name", "n_failed")
    return results.select(
        "check_name", "n_rows", "n_failed", (col("n_failed") == 0).alias("passed")
    )


def build_delivery_report(deliveries: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return quality metrics per delivered file. A line is late if it predates the file's most frequent week."""
    line_counts = deliveries.groupBy("file_name", *PURCHASES).agg(
        count("*").alias("n_rows")
    )
    by_pair = line_counts.groupBy(
        "file_name", *PAIR_KEY, week_start("purchase_date").alias("week_start")
    ).agg(
        _sum("n_rows"),
        _count_lines_where(incomplete_reason().isNotNull()).alias("n_incomplete"),
        _count_lines_where(finite_or_null("items") < 0).alias("n_returns"),
        total(col("n_rows") - 1).alias("n_repeated"),
    )
    count_cols = ["n_rows", "n_incomplete", "n_returns", "n_repeated"]
    n_unknown = _count_lines_where(
        col("unknown_customer") | col("unknown_product")
    ).alias("n_unknown")
    by_week = (
        _flag_unknown_ids(by_pair, dimensions)
        .groupBy("file_name", "week_start")
        .agg(*map(_sum, count_cols), n_unknown)
    )

    file_window = Window.partitionBy("file_name").orderBy(
        isnull("week_start"), desc("n_rows"), "week_start"
    )
    by_file = by_week.withColumn(
        "main_week", first("week_start").over(file_window)
    ).groupBy("file_name")
    return by_file.agg(
        BATCH_FILE.number_or_null(col("file_name")).alias("batch_no"),
        *map(_sum, [*count_cols, "n_unknown"]),
        F.max("main_week").alias("main_week"),
        _count_lines_where(col("week_start") < col("main_week")).alias("n_late"),
    )


def _count_lines_where(condition: Column) -> Column:
    return total(when(condition, col("n_rows")))


def _sum(name: str) -> Column:
    return total(name).alias(name)


def _flag_unknown_ids(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``unknown_customer`` and ``unknown_product`` flags for non-null IDs missing from their dimension table."""
    for entity, dimension_df in (
        ("customer", dimensions.customers),
        ("product", dimensions.products),
    ):
        join_key = f"{entity}_id"
        flag_col = f"unknown_{entity}"
        df = lookup_join(
            df, dimension_df.select(join_key, lit(False).alias(flag_col)), [join_key]
        )
        df = df.withColumn(flag_col, coalesce(flag_col, isnotnull(join_key)))
    return df
