"""Profiling of tables and panels: column roles, missing values, ID coverage and row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    inline,
    isnan,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from basketcast.functions.dates import week_start_date
from basketcast.functions.values import bigint_literal, total
from basketcast.operators.panels import Panel
from basketcast.runtime import union_all


def infer_column_roles(df: DataFrame) -> dict[str, str]:
    """Classify each column as ``numeric``, ``categorical`` or ``other`` based on its data type."""

    def infer_role(data_type: DataType) -> str:
        if isinstance(data_type, NumericType):
            return "numeric"
        return "categorical" if isinstance(data_type, StringType) else "other"

    return {field.name: infer_role(field.dataType) for field in df.schema}


def profile_columns(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute each column's role, row count and missing (null or NaN) count in a single pass.

    If ``weight`` is given, the counts are weighted by that column.
    """
    row_weight = col(weight) if weight else lit(1)
    roles = infer_column_roles(df)

    def build_column_profile(name: str, data_type: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        is_missing = (
            column.isNull() | isnan(column)
            if data_type in ("float", "double")
            else column.isNull()
        )
        return struct(
            lit(name).alias("column_name"),
            lit(roles[name]).alias("role"),
            total(row_weight).alias("n_rows"),
            total(when(is_missing, row_weight)).alias("n_missing"),
        )

    profile_exprs = [
        build_column_profile(name, data_type)
        for name, data_type in df.dtypes
        if name != weight
    ]
    return df.agg(array(*profile_exprs).alias("columns")).select(inline("columns"))


def compute_id_coverage(
    key: str, dimension_df: DataFrame, panel_df: DataFrame, positive_df: DataFrame
) -> DataFrame:
    """Return one row comparing the distinct IDs in a dimension table, a panel and the panel's positive rows."""
    sources = {"listed": dimension_df, "panel": panel_df, "positive": positive_df}
    tagged_ids = union_all(
        df.select(key, lit(name).alias("source")) for name, df in sources.items()
    )
    source_flags = tagged_ids.groupBy(key).agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )
    return source_flags.agg(
        *(count_if(name).alias(f"n_{name}") for name in sources),
        count_if(col("listed") & ~col("positive")).alias("n_idle"),
        count_if(col("panel") & ~col("listed")).alias("n_unlisted"),
    )


def summarise_panel(panel: Panel) -> DataFrame:
    """Return a one-row summary of a panel's size, class balance and date range."""
    customers = panel.customers().select(
        lit(1).alias("n_customers"), lit(0).alias("n_positive")
    )
    positives = panel.positives().select(lit(0).alias("n_customers"), "n_positive")
    first_week, last_week = (
        week_start_date(agg_fn(panel.week_sizes, default=None)) for agg_fn in (min, max)
    )
    return customers.unionByName(positives).agg(
        bigint_literal(len(panel.week_sizes)).alias("n_weeks"),
        total("n_customers").alias("n_customers"),
        bigint_literal(panel.products.size if panel.n_rows else 0).alias("n_products"),
        bigint_literal(panel.n_rows).alias("n_rows"),
        total("n_positive").alias("n_positive"),
        (bigint_literal(panel.n_rows) - total("n_positive")).alias("n_negative"),
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        datediff(last_week, first_week).alias("span_days"),
    )


def compute_split_histogram(panel: Panel, n_bins: int = 50) -> DataFrame:
    """Count each split's rows in equal-width bins between its first and last week. Empty bins are omitted."""
    split_window = Window.partitionBy("split")
    weeks = panel.weeks().withColumn("split", panel.time_split.label("week_start"))
    weeks = weeks.withColumns(
        {
            "first_week": F.min("week_start").over(split_window),
            "last_week": F.max("week_start").over(split_window),
            "split_rows": F.sum("n_rows").over(split_window),
        }
    )
    offset_days = datediff("week_start", "first_week")
    span_days = datediff("last_week", "first_week")
    bin_position = try_divide(offset_days * bigint_literal(n_bins), span_days)
    bin_no = least(coalesce(floor(bin_position), lit(0)) + 1, lit(n_bins)).cast("int")
    by_bin = weeks.groupBy(
        "split", bin_no.alias("bin"), "first_week", "last_week", "split_rows"
    )
    return by_bin.agg(F.sum("n_rows").alias("n_rows"))
