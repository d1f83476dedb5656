"""Purchase activity metrics: volume, frequency and regularity.

``purchase_bitmaps`` always refers to the output of ``calendars.build_purchase_bitmaps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    try_divide,
    unix_date,
    xxhash64,
)

from basketcast.functions import weekbits
from basketcast.functions.dates import iso_year_week, week_start_date, week_start
from basketcast.operators.calendars import build_purchase_bitmaps
from basketcast.operators.joins import lookup_join
from basketcast.operators.sales import filter_sales
from basketcast.sources.schemas import PAIR_KEY

# 2^15 registers per HyperLogLog sketch give a standard error of about 0.6%.
SKETCH_BITS = 15


def get_catalogue_purchases(
    purchase_bitmaps: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Explode the bitmaps of catalogue products into one row per ``week_start`` with a sale."""
    weeks = weekbits.explode_weeks(
        lookup_join(
            purchase_bitmaps, catalogue.select("product_id"), ["product_id"], "inner"
        ),
        "bought",
    )
    return weeks.withColumn("week_start", week_start_date(col("week_no"))).drop(
        "block", "bought", "week_no"
    )


def count_weekly_distinct_products(
    purchase_bitmaps: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count the distinct catalogue products purchased per customer and ISO week."""
    counts = (
        get_catalogue_purchases(purchase_bitmaps, catalogue)
        .groupBy("customer_id", "week_start")
        .count()
    )
    counts = counts.withColumns(iso_year_week("week_start"))
    return counts.select(
        "customer_id", "year", "week", col("count").alias("n_products")
    )


def count_selling_weeks(purchase_bitmaps: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the distinct ISO years, week numbers and weeks in which each catalogue product sold.

    ``activity_key`` sorts products by year count, then week-number count; ``n_weeks`` is the actual number of weeks.
    """
    by_product = purchase_bitmaps.groupBy("product_id", "block").agg(
        bit_or("bought").alias("bought")
    )
    weeks = get_catalogue_purchases(by_product, catalogue).withColumns(
        iso_year_week("week_start")
    )
    counts = weeks.groupBy("product_id").agg(
        count_distinct("year").alias("n_years"),
        count_distinct("week").alias("n_week_numbers"),
        count("*").alias("n_weeks"),
    )
    return counts.withColumn(
        "activity_key", col("n_years") + col("n_week_numbers") / 100
    )


def compute_customer_totals(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute line, order and week counts and mean weekly distinct products for all ``customers`` and other buyers."""
    sales = filter_sales(lines)
    order_stats = sales.groupBy("customer_id").agg(
        count("*").alias("n_lines"),
        count_distinct("order_id").alias("n_orders"),
        to_date(F.min("purchase_date")).alias("first_date"),
        to_date(F.max("purchase_date")).alias("last_date"),
    )
    blocks = build_purchase_bitmaps(lines).groupBy("customer_id", "block")
    blocks = blocks.agg(
        bit_count(bit_or("bought")).alias("weeks"),
        F.sum(bit_count("bought")).alias("products"),
    )
    week_stats = blocks.groupBy("customer_id").agg(
        F.sum("weeks").alias("n_weeks"),
        (F.sum("products") / F.sum("weeks")).alias("mean_weekly_products"),
    )
    totals = order_stats.join(week_stats, "customer_id").join(
        customers.select("customer_id"), "customer_id", "full"
    )
    count_cols = ["n_lines", "n_orders", "n_weeks"]
    return totals.fillna(0, count_cols).select(
        "customer_id", *count_cols, "mean_weekly_products", "first_date", "last_date"
    )


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute the mean number of days between a customer's consecutive purchase days, per product.

    A pair's gaps sum to its last day minus its first, so no sort is needed. Distinct days are counted
    with 64-day bitmaps, which keeps the shuffle far smaller than the input lines.
    """
    day = col("day")
    days = filter_sales(lines).select(
        *PAIR_KEY, unix_date(to_date("purchase_date")).alias("day")
    )
    blocks = days.groupBy(*PAIR_KEY, weekbits.block_index(day)).agg(
        bit_count(bit_or(weekbits.week_bitmask(day))).alias("n_days"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    )
    pairs = blocks.groupBy(*PAIR_KEY).agg(
        (F.sum("n_days") - 1).alias("n_gaps"),
        (F.max("last") - F.min("first")).alias("gap_days"),
    )
    return pairs.groupBy("product_id").agg(
        count("*").alias("n_buyers"),
        count_if(col("n_gaps") > 0).alias("n_repeat_buyers"),
        F.sum("n_gaps").alias("n_gaps"),
        try_divide(F.sum("gap_days"), F.sum("n_gaps")).alias("mean_gap_days"),
    )


def estimate_weekly_reach(lines: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of customers and customer-product pairs.

    Only one fixed-size sketch per task and week is shuffled; the cumulative union runs over one row per week.
    """
    by_week = filter_sales(lines).groupBy(
        week_start("purchase_date").alias("week_start")
    )
    sketches = by_week.agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        hll_sketch_agg(xxhash64(*PAIR_KEY), SKETCH_BITS).alias("pairs"),
    )
    cumulative_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch_cols = ("customers", "pairs")
    return sketches.select(
        "week_start",
        "n_lines",
        *(hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )
