"""Jobs that profile the panels and customer purchase patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from basketcast.functions.dates import iso_year_week
from basketcast.functions.values import bigint_literal
from basketcast.operators import activity, distributions, profiling
from basketcast.operators.calendars import PurchaseCalendar, build_purchase_bitmaps
from basketcast.operators.panels import Panel
from basketcast.runtime import materialise, union_with_label, union_all
from basketcast.sources.inputs import DataFolder


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and products in the dimension tables, the experiment panel and its positive examples."""
    data = DataFolder(spark, data_dir)
    panel = Panel.active(data.purchases, data.products)
    panel_products = data.products.where(lit(panel.n_rows > 0))
    coverage = {
        "customer": profiling.compute_id_coverage(
            "customer_id", data.customers, panel.spans, panel.positives()
        ),
        "product": profiling.compute_id_coverage(
            "product_id", data.products, panel_products, panel.positives()
        ),
    }
    return union_with_label("entity", coverage)


def weekly_positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer-product pairs with a purchase in each week, for catalogue products only."""
    data = DataFolder(spark, data_dir)
    purchases = activity.get_catalogue_purchases(
        build_purchase_bitmaps(data.purchases), data.products
    )
    return purchases.groupBy("week_start").agg(count("*").alias("n_positive"))


def panel_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the experiment panel."""
    data = DataFolder(spark, data_dir)
    customers, products, weeks = Panel.active(
        data.purchases, data.products, lazy_labels=True
    ).factors(data.dimensions)
    weeks = weeks.withColumns(
        iso_year_week("week_start") | {"target": bigint_literal(0)}
    )
    profiles = (
        profiling.profile_columns(factor, weight="weight")
        for factor in (customers, products, weeks)
    )
    return union_all(profiles).drop("role")


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, class balance and date range of the experiment and production panels."""
    data = DataFolder(spark, data_dir)
    active_panel = Panel.active(data.purchases, data.products)
    panels = {
        "active": active_panel,
        "dense": Panel.dense(PurchaseCalendar.of_bitmaps(active_panel.bought)),
    }
    return union_with_label(
        "panel",
        {name: profiling.summarise_panel(panel) for name, panel in panels.items()},
    )


def split_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute the row count and date histogram of the experiment panel's train, validation and test splits."""
    data = DataFolder(spark, data_dir)
    return profiling.compute_split_histogram(
        Panel.active(data.purchases, data.products, lazy_labels=True), bins
    )


def basket_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct catalogue products purchased per customer and week."""
    data = DataFolder(spark, data_dir)
    return activity.count_weekly_distinct_products(
        build_purchase_bitmaps(data.purchases), data.products
    )


def product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weeks with at least one sale for each catalogue product."""
    data = DataFolder(spark, data_dir)
    return activity.count_selling_weeks(
        build_purchase_bitmaps(data.purchases, ["product_id"]), data.products
    )


def profile_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute histograms of weekly basket breadth and product activity."""
    return distributions.compute_histogram(
        _count_measure_values(DataFolder(spark, data_dir)), bins
    )


def density_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute kernel density estimates of weekly basket breadth and product activity."""
    return distributions.estimate_kernel_density(
        _count_measure_values(DataFolder(spark, data_dir)), points
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's line, order and active-week counts, and mean distinct products per active week."""
    data = DataFolder(spark, data_dir)
    return activity.compute_customer_totals(data.purchases, data.customers)


def repurchase_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean repurchase interval, in days, for each product."""
    return activity.compute_repurchase_intervals(DataFolder(spark, data_dir).purchases)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of customers and customer-product pairs to track panel growth."""
    return activity.estimate_weekly_reach(DataFolder(spark, data_dir).transactions)


def _count_measure_values(data: DataFolder) -> DataFrame:
    purchase_bitmaps = materialise(build_purchase_bitmaps(data.purchases))
    return distributions.value_counts(
        {
            "basket_breadth": activity.count_weekly_distinct_products(
                purchase_bitmaps, data.products
            ).select("n_products"),
            "product_activity": activity.count_selling_weeks(
                purchase_bitmaps, data.products
            ).select("activity_key"),
        }
    )
