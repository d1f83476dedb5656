"""Sales filters and weekly aggregations over order lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
)

from basketcast.functions.dates import week_start
from basketcast.functions.values import finite_or_null
from basketcast.sources.schemas import PAIR_KEY


def is_sale(keep_zero: bool = False) -> Column:
    """Match complete lines with a finite, positive quantity. Returns are never netted against sales.

    ``keep_zero`` also includes cancelled (zero-quantity) lines, which show that the customer was active that week.
    """
    items = col("items")
    has_required_fields = (
        isnotnull("customer_id") & isnotnull("product_id") & isnotnull("purchase_date")
    )
    return (
        has_required_fields
        & (items >= 0 if keep_zero else items > 0)
        & (items < math.inf)
    )


def filter_sales(lines: DataFrame, keep_zero: bool = False) -> DataFrame:
    return lines.where(is_sale(keep_zero))


def incomplete_reason() -> Column:
    """Return the reason code for a line's first missing field, or null if the line is complete."""
    return (
        when(isnull("customer_id"), "missing_customer")
        .when(isnull("product_id"), "missing_product")
        .when(isnull("purchase_date"), "missing_date")
        .when(finite_or_null("items").isNull(), "missing_items")
    )


def filter_non_sales(lines: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Return exactly the lines that ``filter_sales`` excludes, each with a rejection ``reason``."""
    reason = coalesce(
        incomplete_reason(), when(col("items") < 0, "return").otherwise("cancelled")
    )
    return lines.where(~coalesce(is_sale(keep_zero), lit(False))).withColumn(
        "reason", reason
    )


def weekly_totals(lines: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Aggregate sales by customer, product and week into total quantity, line count and first purchase time."""
    by_week = filter_sales(lines, keep_zero).groupBy(
        *PAIR_KEY, week_start("purchase_date").alias("week_start")
    )
    return by_week.agg(
        F.sum("items").alias("items"),
        count("*").alias("n_lines"),
        F.min("purchase_date").alias("first_purchase"),
    )


def last_sale_day() -> Column:
    """Return an aggregate expression for the latest sale date in days since 1970-01-01, or null with no sales."""
    return unix_date(to_date(F.max(when(is_sale(), col("purchase_date")))))
