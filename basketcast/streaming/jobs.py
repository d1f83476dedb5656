"""Streaming jobs for incoming purchase batches and service requests.

Each job stores its tables and checkpoint in its own directory under ``out_dir``. Restarting with the same
``out_dir`` resumes without data loss or duplicates. No job uses a watermark, because late rows must still
count towards their event-time week. See ``FileStreamSource`` for ``every`` and ``files_per_step``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from basketcast.functions.dates import week_number, week_start
from basketcast.models import serving
from basketcast.models.base import filter_predicted_purchases
from basketcast.operators import backtest, drift, merges
from basketcast.operators.sales import incomplete_reason, filter_sales, weekly_totals
from basketcast.plans.scoring import PREDICTIONS, get_or_train_model
from basketcast.runtime import run_concurrently, materialise, resolve_output_dir
from basketcast.sources.inputs import DataFolder, create_batch_numbers_df
from basketcast.sources.names import BATCH_FILE
from basketcast.sources.pair_files import parse_pair_lines, write_pair_file
from basketcast.sources.schemas import (
    BATCH_PAIR_KEY,
    BATCH_PAIRS,
    PAIRS,
    PANEL_KEY,
    PURCHASES,
    Schema,
)
from basketcast.sources.tables import (
    MergedTable,
    read_table,
    replace_partitions,
    write_table,
)
from basketcast.streaming.feeds import FileStreamSource
from basketcast.streaming.sinks import DeduplicatingSink, collect_distinct_values

ACCEPTED = "accepted"

_INGESTED_SCHEMA: Schema = PURCHASES | {
    "week_start": "date",
    "outcome": "string",
    "batch_no": "int",
}
_MEANS_SCHEMA: Schema = {"batch_no": "int", "n_rows": "bigint", "new_mean": "double"}
_REQUEST_SCHEMA: Schema = {"request_id": "bigint", "week_no": "int"}
_RESPONSE_SCHEMA: Schema = (
    _REQUEST_SCHEMA
    | PAIRS
    | {"prediction": "int", "week_start": "date", "week_end": "date"}
)
_REJECTION_SCHEMA: Schema = _REQUEST_SCHEMA | {"status": "int"}
_SCORES_SCHEMA: Schema = (
    {"batch_no": "int"}
    | dict.fromkeys(backtest.PAIR_COUNT_COLUMNS, "bigint")
    | dict.fromkeys(("precision", "recall_pairs", "f1"), "double")
)


def stream_ingest_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
) -> DataFrame:
    """Ingest incoming purchase lines exactly once and return the accepted rows.

    The table is partitioned by micro-batch (``step``), ``outcome`` and ``batch_no``, so a replay overwrites its own
    output. ``outcome`` is either ``accepted`` or the rejection reason.
    """
    source = FileStreamSource(DataFolder(spark, data_dir), every, files_per_step)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/ingest"
    outcome = when(isnull("batch_no"), "stray_file").otherwise(
        coalesce(incomplete_reason(), lit(ACCEPTED))
    )

    def ingest_micro_batch(lines_df: DataFrame, epoch_id: int) -> None:
        lines_df = lines_df.withColumn(
            "batch_no", BATCH_FILE.number_or_null(col("file_name"))
        )
        lines_df = lines_df.withColumns(
            {"week_start": week_start("purchase_date"), "outcome": outcome}
        )
        write_table(
            lines_df, f"{job_dir}/lines/step={epoch_id}", ["outcome", "batch_no"]
        )

    source.on_deliveries(ingest_micro_batch, job_dir)
    ingested_df = read_table(spark, f"{job_dir}/lines", _INGESTED_SCHEMA)
    return ingested_df.where(col("outcome") == ACCEPTED).select(
        "batch_no", *PURCHASES, "week_start"
    )


def stream_score_batches(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
) -> DataFrame:
    """Score incoming purchase lines with the saved model and rewrite each affected batch's prediction file."""
    data = DataFolder(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/scoring"
    source = FileStreamSource(data, every, files_per_step)
    model = get_or_train_model(data, model_dir or f"{job_dir}/model")
    pair_sink = DeduplicatingSink(
        spark, f"{job_dir}/pairs", BATCH_PAIRS, BATCH_PAIR_KEY, "batch_no"
    )

    def score_micro_batch(lines_df: DataFrame, epoch_id: int) -> None:
        batch_numbers = collect_distinct_values(lines_df, "batch_no")
        pair_sink.add(
            filter_predicted_purchases(model.predict_lines(lines_df)),
            batch_numbers,
            epoch_id,
        )
        pairs_df = pair_sink.read()
        predictions_dir = f"{job_dir}/{PREDICTIONS}"
        run_concurrently(
            spark,
            lambda n: write_pair_file(
                pairs_df.where(col("batch_no") == n), predictions_dir, n
            ),
            batch_numbers,
        )

    source.on_batches(score_micro_batch, job_dir)
    return pair_sink.read()


def stream_weekly_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
) -> DataFrame:
    """Initialise weekly totals from the purchase history, then add incoming sales to their event-time week."""
    data = DataFolder(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/weekly"
    source = FileStreamSource(data, every, files_per_step)
    totals_table = MergedTable(
        spark,
        f"{job_dir}/totals",
        merges.WEEKLY_SALES_SCHEMA,
        merges.WEEKLY_PARTITION_COLUMNS,
    )
    totals_table.load_once(
        lambda: merges.with_load_metadata(weekly_totals(data.purchases))
    )

    def upsert_totals(lines_df: DataFrame, epoch_id: int) -> None:
        totals_table.apply_once(
            f"step-{epoch_id}",
            partial(merges.add_to_weekly_totals, lines=lines_df, load=epoch_id),
        )

    source.on_batches(upsert_totals, job_dir)
    return totals_table.read().select(*PANEL_KEY, "items", "n_lines")


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Track whether each batch's mean quantity has drifted from the baseline. Input rows are read only once."""
    data = DataFolder(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/drift"
    source = FileStreamSource(data, every, files_per_step)
    results_path = f"{job_dir}/verdicts"

    def compute_drift() -> DataFrame:
        weighted_mean = try_divide(
            F.sum(col("n_rows") * col("new_mean")), F.sum("n_rows")
        )
        by_batch = read_table(spark, f"{job_dir}/means", _MEANS_SCHEMA).groupBy(
            "batch_no"
        )
        means_df = by_batch.agg(
            F.sum("n_rows").alias("n_rows"), weighted_mean.alias("new_mean")
        )
        return drift.with_drift_flag(means_df, data.baseline_mean, threshold)

    def update_drift_results(lines_df: DataFrame, epoch_id: int) -> None:
        write_table(
            drift.compute_quantity_means(lines_df, "batch_no"),
            f"{job_dir}/means/step={epoch_id}",
        )
        write_table(compute_drift(), results_path)

    source.on_batches(update_drift_results, job_dir)
    return read_table(spark, results_path, dict(compute_drift().dtypes))


def stream_predict_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
) -> DataFrame:
    """Score single-pair requests, deduplicated by ``request_id``, and record incomplete ones as rejected."""
    data = DataFolder(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/requests"
    source = FileStreamSource(data, every, files_per_step)
    model = get_or_train_model(data, model_dir or f"{job_dir}/model")
    response_sink = DeduplicatingSink(
        spark, f"{job_dir}/answers", _RESPONSE_SCHEMA, ["request_id"], "week_no"
    )
    rejection_sink = DeduplicatingSink(
        spark, f"{job_dir}/refusals", _REJECTION_SCHEMA, ["request_id"], "week_no"
    )

    def process_requests(log_df: DataFrame, epoch_id: int) -> None:
        requests_df = materialise(
            serving.parse_pair_requests(log_df).withColumn(
                "week_no", week_number("week_start")
            )
        )
        week_numbers = collect_distinct_values(requests_df, "week_no")
        response_sink.add(
            model.score(requests_df.where("complete")), week_numbers, epoch_id
        )
        rejection_sink.add(requests_df.where("not complete"), week_numbers, epoch_id)

    source.on_requests(process_requests, job_dir)
    return response_sink.read().drop("week_no")


def stream_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_step: int | None = None,
) -> DataFrame:
    """Maintain backtest metrics for the submitted predictions, recomputing only batches with new rows."""
    data = DataFolder(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/backtest"
    source = FileStreamSource(data, every, files_per_step)
    scores_path = f"{job_dir}/scores"
    submitted_df = write_table(
        parse_pair_lines(data.submitted_lines), f"{job_dir}/handed_in", ["batch_no"]
    )
    actuals_sink = DeduplicatingSink(
        spark, f"{job_dir}/realised", BATCH_PAIRS, BATCH_PAIR_KEY, "batch_no"
    )

    def update_scores(lines_df: DataFrame, epoch_id: int) -> None:
        batch_numbers = collect_distinct_values(lines_df, "batch_no")
        actuals_sink.add(
            filter_sales(lines_df).select(*BATCH_PAIR_KEY).distinct(),
            batch_numbers,
            epoch_id,
        )
        matched_df = backtest.match_pairs(submitted_df, actuals_sink.read()).where(
            col("batch_no").isin(batch_numbers)
        )
        counts_df = (
            create_batch_numbers_df(spark, batch_numbers)
            .join(backtest.count_pairs(matched_df), "batch_no", "left")
            .fillna(0)
        )
        replace_partitions(
            counts_df.withColumns(backtest.pair_metric_exprs()),
            scores_path,
            ["batch_no"],
        )

    source.on_batches(update_scores, job_dir)
    return read_table(spark, scores_path, _SCORES_SCHEMA)
