"""Purchase calendars: bitmaps of the weeks in which each customer bought each product."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    when,
)

from basketcast.functions import weekbits
from basketcast.functions.dates import week_number
from basketcast.operators.sales import filter_sales
from basketcast.operators.splits import TimeSplit
from basketcast.runtime import materialise, union_all
from basketcast.sources.schemas import PAIR_KEY

# Sentinel batch number that sorts historical data before every batch.
HISTORY_BATCH_NO = -1


def build_week_bitmaps(
    lines: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Aggregate by key and ``block``, with one bitmap per named condition marking the weeks with a matching line."""
    week = col("week_no")
    by_block = lines.withColumn("week_no", week_number("purchase_date")).groupBy(
        *keys, weekbits.block_index(week).alias("block")
    )
    bitmasks = {
        name: when(condition, weekbits.week_bitmask(week)).otherwise(0)
        for name, condition in conditions.items()
    }
    return by_block.agg(*(bit_or(mask).alias(name) for name, mask in bitmasks.items()))


def build_purchase_bitmaps(
    lines: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Aggregate sales into a ``bought`` bitmap per key and ``block``. The default key is the customer-product pair."""
    return build_week_bitmaps(filter_sales(lines), keys, bought=lit(True))


@dataclass(frozen=True)
class CalendarStats:
    """A calendar's distinct buyer and product counts, and its count of purchased pairs per week number."""

    n_customers: int
    n_products: int
    week_positives: dict[int, int]

    @property
    def n_pairs(self) -> int:
        return self.n_customers * self.n_products

    @property
    def time_split(self) -> TimeSplit:
        return TimeSplit.of_weeks(self.week_positives)

    @property
    def next_week(self) -> int | None:
        """The week number following the last sale, or None if there are no sales."""
        return max(self.week_positives) + 1 if self.week_positives else None

    def n_weeks(self, weeks: range) -> int:
        """Count the weeks in ``weeks`` with at least one sale."""
        return sum(week in weeks for week in self.week_positives)

    def n_positive(self, weeks: range) -> int:
        return sum(
            count for week, count in self.week_positives.items() if week in weeks
        )


@dataclass(frozen=True)
class PurchaseCalendar:
    """Purchase bitmaps and statistics for panels and pair models, materialised in one pass over the order lines."""

    bitmaps: DataFrame
    extent: CalendarStats

    @classmethod
    def of(cls, lines: DataFrame) -> PurchaseCalendar:
        return cls.of_bitmaps(materialise(build_purchase_bitmaps(lines)))

    @classmethod
    def of_bitmaps(cls, bitmaps: DataFrame) -> PurchaseCalendar:
        batch_deltas = _compute_batch_deltas(
            bitmaps.withColumn("arrival", lit(HISTORY_BATCH_NO))
        )
        return cls(bitmaps, _get_stats_as_of(batch_deltas, HISTORY_BATCH_NO))

    def pair_counts(self, **periods: range) -> DataFrame:
        """Count purchase weeks for every pair with a sale, with one column per named period."""
        count_exprs = [
            F.sum(bit_count(weekbits.mask_weeks("bought", weeks))).alias(name)
            for name, weeks in periods.items()
        ]
        return self.bitmaps.groupBy(*PAIR_KEY).agg(*count_exprs)


@dataclass(frozen=True)
class VersionedCalendar:
    """A calendar that records the batch in which each purchase first arrived, for point-in-time queries.

    For each pair, block and ``arrival``, the ``bought`` bitmap contains only the weeks first seen in that batch.
    """

    bitmaps: DataFrame
    growth: list[Row]

    @classmethod
    def of(cls, transactions: DataFrame) -> VersionedCalendar:
        """Build a calendar from order lines with a ``batch_no`` column, which is null for historical data."""
        lines = transactions.withColumn(
            "arrival", coalesce("batch_no", lit(HISTORY_BATCH_NO))
        )
        preceding_window = (
            Window.partitionBy(*PAIR_KEY, "block")
            .orderBy("arrival")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        unseen_mask = bitwise_not(
            coalesce(bit_or("bought").over(preceding_window), lit(0))
        )
        batch_bitmaps = build_purchase_bitmaps(lines, [*PAIR_KEY, "arrival"])
        bitmaps = materialise(
            batch_bitmaps.withColumn("bought", col("bought").bitwiseAND(unseen_mask))
        )
        return cls(bitmaps, _compute_batch_deltas(bitmaps))

    @cached_property
    def n_rows(self) -> int:
        return self.bitmaps.count()

    def extent_through(self, batch_no: int) -> CalendarStats:
        return _get_stats_as_of(self.growth, batch_no)


def _compute_batch_deltas(bitmaps: DataFrame) -> list[Row]:
    """Count each batch's new buyers, products and weekly purchases: at most one row per batch, metric and week."""
    weekly_counts = (
        weekbits.explode_weeks(bitmaps, "bought").groupBy("arrival", "week_no").count()
    )
    deltas = [weekly_counts.withColumn("figure", lit("week"))]
    for key in PAIR_KEY:
        new_key_counts = (
            bitmaps.groupBy(key)
            .agg(F.min("arrival").alias("arrival"))
            .groupBy("arrival")
            .count()
        )
        deltas.append(
            new_key_counts.withColumns({"week_no": lit(None), "figure": lit(key)})
        )
    return union_all(deltas).collect()


def _get_stats_as_of(batch_deltas: list[Row], max_batch_no: int) -> CalendarStats:
    key_counts: Counter[str] = Counter()
    week_counts: Counter[int] = Counter()
    for batch_no, week, count, metric in batch_deltas:
        if batch_no > max_batch_no:
            continue
        if metric == "week":
            week_counts[week] += count
        else:
            key_counts[metric] += count
    return CalendarStats(
        key_counts["customer_id"], key_counts["product_id"], dict(week_counts)
    )
