"""Jobs that build, split, sample and incrementally update the training panels."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, isnull, lit

from basketcast.functions.dates import iso_year_week, next_week_window
from basketcast.operators import merges
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.operators.panels import Panel
from basketcast.operators.sales import last_sale_day, weekly_totals
from basketcast.operators.sampling import draw_exactly, compute_sample_size
from basketcast.runtime import (
    DEFAULT_SEED,
    run_concurrently,
    materialise,
    resolve_output_dir,
    union_with_label,
    union_all,
)
from basketcast.sources.files import Record
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import ATTRIBUTES, PAIR_KEY, PANEL_KEY
from basketcast.sources.tables import MergedTable


def weekly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer, product and week to get the production panel's positive examples."""
    return weekly_totals(DataFolder(spark, data_dir).purchases).select(
        *PANEL_KEY, "items", lit(1).alias("target")
    )


def weekly_purchases_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by ISO week, including cancelled (zero-quantity) lines; ``target`` is 1 if the total is positive."""
    totals = weekly_totals(DataFolder(spark, data_dir).purchases, keep_zero=True)
    labelled = totals.withColumns(
        iso_year_week("week_start") | {"target": (col("items") > 0).cast("int")}
    )
    return labelled.select(
        *PAIR_KEY, "year", "week", "items", "first_purchase", "target"
    )


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production panel: a cross join of buyers, sold products and sale weeks, with labels and attributes."""
    data = DataFolder(spark, data_dir)
    panel = Panel.dense(PurchaseCalendar.of(data.purchases))
    return panel.rows(data.dimensions).select(*PANEL_KEY, "target", *ATTRIBUTES)


def active_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experiment panel: active customer-weeks cross joined with the catalogue, with labels and attributes."""
    data = DataFolder(spark, data_dir)
    panel_df = Panel.active(data.purchases, data.products).rows(data.dimensions)
    return panel_df.withColumns(iso_year_week("week_start")).select(
        *PANEL_KEY, "year", "week", "target", *ATTRIBUTES
    )


def next_week_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the customer and product dimensions into scoring candidates for the week after the latest sale."""
    data = DataFolder(spark, data_dir)
    (last_day,) = data.purchases.agg(last_sale_day()).first()
    week_bounds = next_week_window(date_from_unix_date(lit(last_day).cast("int")))
    return (
        data.dimensions.all_pairs()
        .withColumns(week_bounds)
        .select(*PAIR_KEY, *week_bounds, *ATTRIBUTES)
    )


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    train_until: float = 0.6,
    valid_until: float = 0.8,
) -> DataFrame:
    """Split the experiment panel chronologically into train, valid and test by fractions of its date range."""
    data = DataFolder(spark, data_dir)
    panel = Panel.active(data.purchases, data.products, (train_until, valid_until))
    return panel.rows().withColumn("split", panel.time_split.label("week_start"))


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    n_train: int = 10_000_000,
    n_display: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw two reproducible, exact-size samples from the experiment panel: one for training and one for display."""
    data = DataFolder(spark, data_dir)
    panel = Panel.active(data.purchases, data.products)
    samples = {
        "train": _sample_panel(panel.split("train"), n_train, seed),
        "display": _sample_panel(panel, n_display, seed),
    }
    return union_with_label("draw", samples)


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    of_train: float = 0.8,
    of_valid: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reproducibly downsample the production panel's training and validation splits to exact fractions."""
    panel = Panel.dense(PurchaseCalendar.of(DataFolder(spark, data_dir).purchases))
    fractions = {"train": of_train, "valid": of_valid}

    def sample_split(split: str) -> DataFrame:
        split_panel = panel.split(split)
        return _sample_panel(
            split_panel, compute_sample_size(split_panel.n_rows, fractions[split]), seed
        ).withColumn("split", lit(split))

    return union_all(run_concurrently(spark, sample_split, fractions))


def merge_weekly_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new batches into the ``weekly_totals`` table and return each row with the latest batch's merge action."""
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/weekly_totals"
    table = MergedTable(
        spark, path, merges.WEEKLY_SALES_SCHEMA, merges.WEEKLY_PARTITION_COLUMNS
    )
    _merge_pending_batches(
        table,
        data,
        weekly_totals,
        merges.add_to_weekly_totals,
        merges.recomputed_weekly_totals,
    )
    action = merges.merge_action(data.latest_batch_no, changed="updated")
    return table.read().select(*PANEL_KEY, "items", action.alias("merge_action"))


def update_dense_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new batches into the ``dense_panel`` table and return the rows changed by the latest batch."""
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/dense_panel"
    table = MergedTable(
        spark, path, merges.PANEL_SCHEMA, merges.PANEL_PARTITION_COLUMNS
    )
    _merge_pending_batches(
        table,
        data,
        _build_dense_rows_by_week,
        merges.extend_dense_panel,
        is_arranged=True,
    )
    action = merges.merge_action(data.latest_batch_no, changed="relabelled")
    changed_df = table.read().where(col("last_load") == data.latest_batch_no)
    return changed_df.select(*PANEL_KEY, "target", action.alias("merge_action"))


def _build_dense_rows_by_week(lines: DataFrame) -> DataFrame:
    return Panel.dense(PurchaseCalendar.of(lines)).rows_by_week()


def _sample_panel(panel: Panel, size: int, seed: int) -> DataFrame:
    return (
        panel.rows()
        if size >= panel.n_rows
        else draw_exactly(panel.rows(), PANEL_KEY, size, seed)
    )


def _merge_pending_batches(
    table: MergedTable,
    data: DataFolder,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[..., DataFrame],
    recompute: Callable[[DataFrame, set[int]], DataFrame] | None = None,
    is_arranged: bool = False,
) -> None:
    """Initialise the table, if missing, from all data before the latest batch, then merge each pending batch.

    The commit metadata stores the digests of the merged batches. If those batches have since changed, the affected
    weeks are passed to ``recompute``. The table is fully rebuilt if ``recompute`` is not given or an affected week
    has no sales left. ``is_arranged`` indicates that the output of ``build`` is already clustered by week.
    """
    digests = merges.compute_sale_digests(data.batches)
    latest_batch_no = data.latest_batch_no or 0

    def get_lines_through(batch_no: int) -> DataFrame:
        return data.transactions.where(
            isnull("batch_no") | (col("batch_no") <= batch_no)
        )

    def build_commit_metadata(batch_no: int, version: int) -> Record:
        return {
            "version": version,
            "through": batch_no,
            "digests": sorted(d for d in digests if d[0] <= batch_no),
        }

    def build_initial_load() -> DataFrame:
        return merges.with_load_metadata(build(get_lines_through(latest_batch_no - 1)))

    def commit(
        transform: Callable[[DataFrame], DataFrame],
        through_batch_no: int,
        full_refresh: bool = False,
    ) -> None:
        version = table.last_note()["version"] + 1
        table.apply_once(
            f"version-{version:09d}",
            transform,
            build_commit_metadata(through_batch_no, version),
            full_refresh,
        )

    table.load_once(
        build_initial_load, build_commit_metadata(latest_batch_no - 1, 0), is_arranged
    )
    last_commit = table.last_note()
    changed_digests = set(map(tuple, last_commit["digests"])) ^ {
        digest for digest in digests if digest[0] <= last_commit["through"]
    }
    if changed_weeks := {week for _, week, *_ in changed_digests}:
        recomputed_df = (
            materialise(
                recompute(get_lines_through(last_commit["through"]), changed_weeks)
            )
            if recompute
            else None
        )
        if recomputed_df is not None and recomputed_df.select(
            "week_start"
        ).distinct().count() == len(changed_weeks):
            commit(lambda _: recomputed_df, last_commit["through"])
        else:
            commit(
                lambda _: build_initial_load(), latest_batch_no - 1, full_refresh=True
            )
    last_merged_batch_no = table.last_note()["through"]
    for batch_no in data.batch_numbers:
        if batch_no > last_merged_batch_no:
            commit(partial(merge, lines=data.batch(batch_no), load=batch_no), batch_no)
