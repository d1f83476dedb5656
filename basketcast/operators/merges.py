"""Incremental merges of new order lines into stored tables.

A merge reads the stored rows and the new lines, never the full history, and returns the new content of
the affected partitions only. Digests detect changes to previously merged batches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from basketcast.functions import weekbits
from basketcast.functions.dates import week_start_date, week_number, week_start
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.operators.joins import KeySet
from basketcast.operators.panels import (
    explode_week_blocks,
    to_label_cells,
    explode_grid,
)
from basketcast.operators.sales import filter_sales, weekly_totals
from basketcast.runtime import materialise, compute_task_count, union_all
from basketcast.sources.schemas import PAIR_KEY, PANEL_KEY, Schema

# ``first_load`` and ``last_load`` identify the loads that inserted and last updated a row.
WEEKLY_SALES_SCHEMA: Schema = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "items": "double",
    "n_lines": "bigint",
    "first_load": "bigint",
    "last_load": "bigint",
    "week_start": "date",
}
WEEKLY_PARTITION_COLUMNS = ["week_start"]

# New buyers are backfilled for every past week. Partitioning by load lets those rows be appended without a rewrite.
PANEL_SCHEMA: Schema = {
    "customer_id": "bigint",
    "product_id": "bigint",
    "target": "int",
    "last_load": "bigint",
    "first_load": "bigint",
    "week_start": "date",
}
PANEL_PARTITION_COLUMNS = ["first_load", "week_start"]

INITIAL_LOAD = -1

# (batch number, week number, row count, checksum) for one batch's sales in one week.
Digest = tuple[int, int, int, int]


def compute_sale_digests(batches: DataFrame) -> set[Digest]:
    checksum = F.sum(xxhash64(*PAIR_KEY, "purchase_date", "items").cast("decimal(38)"))
    digests = (
        filter_sales(batches)
        .groupBy("batch_no", week_number("purchase_date"))
        .agg(count("*"), checksum)
    )
    return {tuple(map(int, row)) for row in digests.collect()}


def with_load_metadata(df: DataFrame, load: int = INITIAL_LOAD) -> DataFrame:
    """Mark rows as inserted by ``load``."""
    return df.withColumns(
        dict.fromkeys(("first_load", "last_load"), lit(load).cast("bigint"))
    )


def merge_action(load: int | None, changed: str) -> Column:
    """Return the action ``load`` applied to a row: ``inserted``, the label passed as ``changed``, or ``unchanged``."""
    is_inserted = col("first_load") == load
    is_changed = col("last_load") == load
    return (
        when(is_inserted, "inserted").when(is_changed, changed).otherwise("unchanged")
    )


def add_to_weekly_totals(stored: DataFrame, lines: DataFrame, load: int) -> DataFrame:
    """Add the sales in ``lines`` to the stored totals and return every affected week, regardless of age."""
    new_totals = materialise(weekly_totals(lines).drop("first_purchase"))
    affected = _filter_by_weeks(stored, _collect_distinct_weeks(new_totals))
    return (
        affected.unionByName(
            with_load_metadata(new_totals, load).withColumn("first_load", lit(None))
        )
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("items").alias("items"),
            F.sum("n_lines").alias("n_lines"),
            coalesce(F.min("first_load"), lit(load)).alias("first_load"),
            when(bool_or(isnull("first_load")), load)
            .otherwise(F.max("last_load"))
            .alias("last_load"),
        )
    )


def recomputed_weekly_totals(lines: DataFrame, weeks: Iterable[int]) -> DataFrame:
    """Recompute totals for ``weeks`` from historical and batch lines, as if they had been merged in order."""
    load = coalesce("batch_no", lit(INITIAL_LOAD)).cast("bigint")
    sales = filter_sales(lines).where(week_number("purchase_date").isin(sorted(weeks)))
    return sales.groupBy(
        *PAIR_KEY, week_start("purchase_date").alias("week_start")
    ).agg(
        F.sum("items").alias("items"),
        count("*").alias("n_lines"),
        F.min(load).alias("first_load"),
        F.max(load).alias("last_load"),
    )


def extend_dense_panel(stored: DataFrame, lines: DataFrame, load: int) -> DataFrame:
    """Return rows for new buyers, products and weeks, plus the partitions relabelled by late-arriving sales."""
    calendar = PurchaseCalendar.of(lines)
    existing_weeks = _collect_distinct_weeks(stored)
    inserted = with_load_metadata(
        _build_missing_rows(stored, existing_weeks, calendar), load
    )
    late_weeks = existing_weeks & calendar.extent.week_positives.keys()
    return inserted.unionByName(
        _relabel_partitions(_filter_by_weeks(stored, late_weeks), calendar, load)
    )


def _build_missing_rows(
    stored: DataFrame, existing_weeks: set[int], calendar: PurchaseCalendar
) -> DataFrame:
    """Build three disjoint sets of rows: new buyers, existing buyers with new products, and existing pairs in new weeks."""
    # The panel is dense, so any single week contains all of its buyers and products.
    first_week_rows = _filter_by_weeks(stored, sorted(existing_weeks)[:1])
    buyers, products = (
        _flag_existing_keys(first_week_rows, calendar.bitmaps, key) for key in PAIR_KEY
    )
    all_weeks = existing_weeks | calendar.extent.week_positives.keys()
    buyer_counts = dict(buyers.groupBy("is_old").count().collect())

    def build_grid(
        is_existing_buyer: bool, product_filter: Column, weeks: set[int]
    ) -> DataFrame:
        spans = buyers.where(col("is_old") == is_existing_buyer).select(
            "customer_id", explode_week_blocks(weeks)
        )
        product_keys = KeySet(products.where(product_filter).select("product_id"))
        n_rows = buyer_counts.get(is_existing_buyer, 0) * product_keys.size * len(weeks)
        grid = product_keys.fill_grid(
            spans,
            to_label_cells(calendar.bitmaps),
            compute_task_count(stored.sparkSession, n_rows),
        )
        return grid if n_rows else grid.limit(0)

    grids = [
        build_grid(False, lit(True), all_weeks),
        build_grid(True, ~col("is_old"), all_weeks),
        build_grid(True, col("is_old"), all_weeks - existing_weeks),
    ]
    return explode_grid(union_all(grids))


def _flag_existing_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    flagged = existing.select(key, lit(True).alias("is_old")).unionByName(
        incoming.select(key, lit(False).alias("is_old"))
    )
    return materialise(flagged.groupBy(key).agg(bool_or("is_old").alias("is_old")))


def _relabel_partitions(
    stored: DataFrame, calendar: PurchaseCalendar, load: int
) -> DataFrame:
    sales = weekbits.explode_weeks(calendar.bitmaps, "bought")
    sales = sales.select(
        *PAIR_KEY,
        week_start_date(col("week_no")).alias("week_start"),
        lit(True).alias("sold"),
    )
    needs_update = isnotnull("sold") & (col("target") == 0)
    joined = stored.join(sales, PANEL_KEY, "left")
    affected = joined.join(
        joined.where(needs_update).select(*PANEL_PARTITION_COLUMNS).distinct(),
        PANEL_PARTITION_COLUMNS,
        "left_semi",
    )
    new_values = {"target": 1, "last_load": load}
    updates = {
        name: when(needs_update, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return affected.withColumns(updates).drop("sold")


def _collect_distinct_weeks(df: DataFrame) -> set[int]:
    return {
        row[0]
        for row in df.select("week_start")
        .distinct()
        .select(week_number("week_start"))
        .collect()
    }


def _filter_by_weeks(stored: DataFrame, weeks: Iterable[int]) -> DataFrame:
    """Filter to ``weeks``, using literal dates to enable partition pruning."""
    return stored.where(
        col("week_start").isin([week_start_date(week) for week in sorted(weeks)])
    )
