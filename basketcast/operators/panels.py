"""Labelled customer-by-product-by-week panels.

A panel is much larger than its source order lines and nearly all zeros, so it is stored in factorised
form. Sizes, splits and training statistics are computed from the factors. When the full rows are needed,
labels and attributes are joined per customer, and products and weeks are exploded after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, inline, lit

from basketcast.functions import weekbits
from basketcast.functions.dates import week_start_date
from basketcast.functions.values import bigint_literal, total
from basketcast.operators.calendars import (
    PurchaseCalendar,
    build_purchase_bitmaps,
    build_week_bitmaps,
)
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.joins import KeySet
from basketcast.operators.sales import filter_sales
from basketcast.operators.splits import DEFAULT_SPLIT_BOUNDARIES, TimeSplit
from basketcast.runtime import (
    ROWS_PER_TASK,
    repartition_for_fan_out,
    collection_literal,
    materialise,
    create_small_df,
    compute_task_count,
)
from basketcast.sources.schemas import PAIR_KEY

GRID_COLUMNS = [*PAIR_KEY, "block", "weeks", "bought"]
PAIRS_PER_TASK = 500_000


@dataclass(frozen=True)
class Panel:
    """The cross join of customer-weeks and products, in factorised form.

    Attributes:
        spans: ``customer_id``, ``block`` and the ``weeks`` bitmap of weeks in which the customer has rows.
        products: the product keys to cross join with each customer-week.
        bought: ``customer_id``, ``product_id``, ``block`` and the ``bought`` bitmap of weeks with target 1.
        week_sizes: the customer count per week number.
        time_split: the train, validation and test periods of the whole panel.
    """

    spans: DataFrame
    products: KeySet
    bought: DataFrame
    week_sizes: dict[int, int]
    time_split: TimeSplit

    @classmethod
    def dense(
        cls,
        calendar: PurchaseCalendar,
        split_boundaries: tuple[float, float] = DEFAULT_SPLIT_BOUNDARIES,
    ) -> Panel:
        """Build the production panel: the cross join of all buyers, sold products and weeks with a sale."""
        week_sizes = dict.fromkeys(
            calendar.extent.week_positives, calendar.extent.n_customers
        )
        buyers = materialise(calendar.bitmaps.select("customer_id").distinct())
        spans = buyers.select("customer_id", explode_week_blocks(week_sizes))
        product_keys = KeySet(calendar.bitmaps.select("product_id").distinct())
        return cls(
            spans,
            product_keys,
            calendar.bitmaps,
            week_sizes,
            TimeSplit.of_weeks(week_sizes, split_boundaries),
        )

    @classmethod
    def active(
        cls,
        lines: DataFrame,
        catalogue: DataFrame,
        split_boundaries: tuple[float, float] = DEFAULT_SPLIT_BOUNDARIES,
        lazy_labels: bool = False,
    ) -> Panel:
        """Build the experiment panel: customer-weeks with a purchase or cancellation, cross joined with the catalogue.

        Weeks and labels are materialised in one pass over the lines. ``lazy_labels`` defers the labels, making
        that pass cheaper for jobs that never read the target.
        """
        product_keys = KeySet(catalogue.select("product_id"))
        orders = filter_sales(lines, keep_zero=True)
        match_all = lit(True)
        if lazy_labels:
            spans = build_week_bitmaps(orders, ["customer_id"], weeks=match_all)
            purchase_bitmaps = build_purchase_bitmaps(lines)
        else:
            pair_bitmaps = materialise(
                build_week_bitmaps(
                    orders, PAIR_KEY, weeks=match_all, bought=col("items") > 0
                )
            )
            spans = pair_bitmaps.groupBy("customer_id", "block").agg(
                bit_or("weeks").alias("weeks")
            )
            purchase_bitmaps = pair_bitmaps.where(col("bought") != 0).drop("weeks")
        spans = materialise(spans if product_keys.size else spans.limit(0))
        week_sizes = dict(
            weekbits.explode_weeks(spans, "weeks").groupBy("week_no").count().collect()
        )
        return cls(
            spans,
            product_keys,
            purchase_bitmaps,
            week_sizes,
            TimeSplit.of_weeks(week_sizes, split_boundaries),
        )

    @property
    def n_customer_weeks(self) -> int:
        return sum(self.week_sizes.values())

    @property
    def n_rows(self) -> int:
        return self.n_customer_weeks * self.products.size

    @cached_property
    def n_pairs(self) -> int:
        return self.customers().count() * self.products.size

    def split(self, *periods: str) -> Panel:
        """Restrict the panel to one period or several consecutive periods."""
        weeks = range(
            self.time_split.weeks(periods[0]).start,
            self.time_split.weeks(periods[-1]).stop,
        )
        spans = self.spans.withColumn(
            "weeks", weekbits.mask_weeks("weeks", weeks)
        ).where(col("weeks") != 0)
        return replace(
            self,
            spans=spans,
            week_sizes={w: n for w, n in self.week_sizes.items() if w in weeks},
        )

    def customers(self) -> DataFrame:
        """Return each ``customer_id`` in the panel with its week count, ``n_weeks``."""
        return self.spans.groupBy("customer_id").agg(
            F.sum(bit_count("weeks")).alias("n_weeks")
        )

    def weeks(self) -> DataFrame:
        """Return each ``week_start`` in the panel with its row count, ``n_rows``."""
        records = [
            {"week_no": week, "n_rows": n * self.products.size}
            for week, n in self.week_sizes.items()
        ]
        weeks = create_small_df(
            self.spans.sparkSession, records, "week_no int, n_rows bigint"
        )
        return weeks.select(
            week_start_date(col("week_no")).alias("week_start"), "n_rows"
        )

    def factors(self, dimensions: Dimensions) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the distinct customers, products and weeks, with attributes and their panel row count as ``weight``.

        Every column except the target belongs to one of the three, so its statistics do not require expanding the panel.
        """
        customers = self.customers().select(
            "customer_id", (col("n_weeks") * self.products.size).alias("weight")
        )
        products = self.products.keys.withColumn(
            "weight", bigint_literal(self.n_customer_weeks)
        ).where(col("weight") > 0)
        return (
            customers.join(dimensions.customers, "customer_id", "left"),
            products.join(dimensions.products, "product_id", "left"),
            self.weeks().withColumnRenamed("n_rows", "weight"),
        )

    def positives(self) -> DataFrame:
        """Return ``customer_id``, ``product_id`` and ``n_positive``, the count of rows with target 1. Pairs may repeat."""
        weeks = range(
            min(self.week_sizes, default=0), max(self.week_sizes, default=-1) + 1
        )
        counts = self.bought.select(
            *PAIR_KEY,
            bit_count(weekbits.mask_weeks("bought", weeks)).alias("n_positive"),
        )
        return counts.where(col("n_positive") > 0).join(
            self.products.keys, "product_id", "left_semi"
        )

    def count_positives(self) -> int:
        return self.positives().agg(total("n_positive")).first()[0]

    def pairs(self, dimensions: Dimensions | None = None) -> DataFrame:
        """Return the panel's distinct pairs, with their attributes if ``dimensions`` is given."""
        return self._by_product(self.spans.select("customer_id").distinct(), dimensions)

    def pair_totals(self, dimensions: Dimensions | None = None) -> DataFrame:
        """Return each pair with its row count, ``n_weeks``, and positive label count, ``n_positive``."""
        positives = (
            self.positives()
            .groupBy(*PAIR_KEY)
            .agg(F.sum("n_positive").alias("n_positive"))
        )
        return self._by_product(self.customers(), dimensions, positives)

    def grid(
        self, dimensions: Dimensions | None = None, rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Return the ``weeks`` and ``bought`` bitmaps per pair and block, in partitions sized for ``explode_grid``."""
        n_tasks = compute_task_count(
            self.spans.sparkSession, self.n_rows, rows_per_task
        )
        return self._by_product(
            self.spans, dimensions, to_label_cells(self.bought), n_tasks
        )

    def rows(self, dimensions: Dimensions | None = None) -> DataFrame:
        """Expand the panel to ``customer_id``, ``product_id``, ``week_start`` and ``target``, followed by any attributes."""
        return explode_grid(self.grid(dimensions))

    def rows_by_week(self) -> DataFrame:
        """Expand like ``rows``, but range-partition before the product fan-out so each task holds only a few weeks."""
        customer_weeks = weekbits.explode_weeks(self.spans, "weeks").select(
            "week_no", "customer_id"
        )
        labels = weekbits.explode_weeks(self.bought, "bought").select(
            "week_no", *PAIR_KEY, lit(1).alias("target")
        )
        grid = self.products.fill_grid(
            customer_weeks,
            labels,
            compute_task_count(customer_weeks.sparkSession, self.n_rows),
            ranged=True,
        )
        return grid.select(
            *PAIR_KEY, week_start_date(col("week_no")).alias("week_start"), "target"
        )

    def _by_product(
        self,
        customers: DataFrame,
        dimensions: Dimensions | None,
        cells: DataFrame | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Cross join ``customers`` with the products. The default task count assumes pairs are not exploded into weeks."""
        n_tasks = n_tasks or compute_task_count(
            self.spans.sparkSession, self.n_pairs, PAIRS_PER_TASK
        )
        if dimensions:
            customers = customers.join(dimensions.customers, "customer_id", "left")
        attributes = dimensions.products if dimensions else None
        if cells is None:
            return self.products.spread(
                repartition_for_fan_out(customers, ["customer_id"], n_tasks),
                attributes,
                n_tasks,
            )
        return self.products.fill_grid(customers, cells, n_tasks, attributes)


def explode_week_blocks(weeks: Iterable[int]) -> Column:
    """Build a generator column that expands every row into the same ``block`` and ``weeks`` bitmap entries."""
    blocks = [
        {"block": block, "weeks": bitmap}
        for block, bitmap in weekbits.pack_weeks(weeks).items()
    ]
    return inline(collection_literal(blocks, "array<struct<block int, weeks bigint>>"))


def to_label_cells(purchase_bitmaps: DataFrame) -> DataFrame:
    """Select the purchase bitmap columns in the order that ``KeySet.fill_grid`` expects."""
    return purchase_bitmaps.select("customer_id", "block", "product_id", "bought")


def explode_grid(grid: DataFrame) -> DataFrame:
    """Explode the ``weeks`` and ``bought`` bitmaps into one labelled row per week."""
    passthrough_cols = [name for name in grid.columns if name not in GRID_COLUMNS]
    week = col("week_no")
    return weekbits.explode_weeks(grid, "weeks").select(
        *PAIR_KEY,
        week_start_date(week).alias("week_start"),
        weekbits.get_week_bit("bought", week).alias("target"),
        *passthrough_cols,
    )
