"""Jobs that read, validate and clean the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from basketcast.functions.dates import week_start
from basketcast.functions.values import nan_to_null
from basketcast.models.date_features import DateFeatures
from basketcast.operators import quality
from basketcast.operators.dimensions import get_product_names
from basketcast.operators.profiling import profile_columns
from basketcast.operators.sales import filter_non_sales, filter_sales
from basketcast.runtime import resolve_output_dir, union_with_label, union_all
from basketcast.sources.inputs import DataFolder
from basketcast.sources.pair_files import parse_pair_lines, get_rejected_lines
from basketcast.sources.schemas import ATTRIBUTES, BATCH_PAIR_KEY, PAIR_KEY, PURCHASES
from basketcast.sources.tables import write_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the history, customer and product tables exist, and report each column's role and missing count."""
    tables = DataFolder(spark, data_dir).core_tables()
    return union_with_label(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )


def preview_purchases(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the earliest order lines, sorted deterministically regardless of storage order."""
    sort_cols = [
        asc_nulls_last(name)
        for name in ("purchase_date", "order_id", *PAIR_KEY, "items")
    ]
    lines = DataFolder(spark, data_dir).purchases.withColumn(
        "items", nan_to_null("items")
    )
    preview_df = lines.orderBy(*sort_cols).limit(n_rows)
    return preview_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), *PURCHASES
    )


def clean_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Write historical sales to the ``sales`` table, partitioned by week, and all other lines to ``rejected_lines``."""
    out_dir = resolve_output_dir(spark, out_dir)
    lines = DataFolder(spark, data_dir).purchases.select(*PURCHASES)
    write_table(filter_non_sales(lines, keep_zero), f"{out_dir}/rejected_lines")
    sales_df = filter_sales(lines, keep_zero).withColumn(
        "week_start", week_start("purchase_date")
    )
    return write_table(sales_df, f"{out_dir}/sales", ["week_start"])


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered union of order lines from the history and all weekly batches."""
    return DataFolder(spark, data_dir).transactions.withColumn(
        "items", nan_to_null("items")
    )


def enrich_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every line of the latest batch with customer and product attributes for scoring."""
    data = DataFolder(spark, data_dir)
    lines = data.latest_batch.select(
        *BATCH_PAIR_KEY,
        "purchase_date",
        week_start("purchase_date").alias("week_start"),
    )
    return data.dimensions.enrich(lines).select(*lines.columns, *ATTRIBUTES)


def read_submitted_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the distinct pairs submitted for each batch and write rejected lines to the ``unusable_lines`` table."""
    lines = DataFolder(spark, data_dir).submitted_lines
    write_table(
        get_rejected_lines(lines),
        f"{resolve_output_dir(spark, out_dir)}/unusable_lines",
    )
    return parse_pair_lines(lines).distinct()


def history_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical lines that are duplicates or have missing values, non-positive quantities or unknown IDs."""
    data = DataFolder(spark, data_dir)
    return quality.run_history_checks(data.purchases, data.dimensions)


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, returned, duplicate, unknown-ID and late lines in each delivered file."""
    data = DataFolder(spark, data_dir)
    return quality.build_delivery_report(data.deliveries, data.dimensions)


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar features of every order line. ``year`` is the calendar's; ``iso_year`` goes with ``week``."""
    return DateFeatures().transform(
        DataFolder(spark, data_dir).purchases.select(
            *PAIR_KEY, "order_id", "purchase_date"
        )
    )


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of each catalogue product."""
    return get_product_names(DataFolder(spark, data_dir).products)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and product dimension keys, and the distinct buyers, sold products and weeks of the dense panel."""
    data = DataFolder(spark, data_dir)
    key_cols = ["buyer", "sold_product", "week"]
    sales_keys = (
        filter_sales(data.purchases)
        .select(*PAIR_KEY, week_start("purchase_date"))
        .toDF(*key_cols)
    )
    key_tables = [
        data.customers.select(col("customer_id").alias("customer")),
        data.products.select(col("product_id").alias("product")),
        sales_keys.groupingSets([[name] for name in key_cols], *key_cols)
        .count()
        .drop("count"),
    ]
    string_key_tables = (
        df.select(*(col(name).cast("string") for name in df.columns))
        for df in key_tables
    )
    return union_all(
        df.unpivot([], None, "kind", "key_value") for df in string_key_tables
    ).dropna()
