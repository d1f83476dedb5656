"""Jobs that train the pair-rate model and generate recommendations, forecasts and prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from basketcast.functions.dates import (
    format_epoch_day,
    week_to_epoch_day,
    week_start_date,
)
from basketcast.models.base import PurchaseModel, filter_predicted_purchases
from basketcast.models.pair_rate import (
    EQUIVALENT_TREE_PARAMS,
    PairRateModel,
    holdout_confusion,
    score_panel_pairs,
)
from basketcast.models.serving import DEFAULT_TOP_K, top_recommendations
from basketcast.models.store import ModelStore, RunLog
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.operators.metrics import weighted_f1
from basketcast.operators.sales import last_sale_day
from basketcast.runtime import materialise, resolve_output_dir, create_small_df
from basketcast.sources.inputs import DataFolder
from basketcast.sources.names import PAIR_FILE
from basketcast.sources.pair_files import (
    read_pair_files,
    write_pair_file,
    write_pair_files,
)
from basketcast.sources.schemas import PAIR_KEY
from basketcast.sources.tables import write_table

# Batch predictions and next-week forecasts use the same file names, so they are written to separate directories.
PREDICTIONS = "predictions"
FORECASTS = "forecasts"


def weekly_priority_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write each customer's top offers for next week, with product names, to ``priority_lists`` and return them."""
    offers_df, week = build_offers_from_history(DataFolder(spark, data_dir), length)
    return publish_offers(
        offers_df, week, f"{resolve_output_dir(spark, out_dir)}/priority_lists"
    )


def pair_rate_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the pair-rate model on the purchase history, promote it, and score every pair in the dense panel."""
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    calendar = PurchaseCalendar.of(data.purchases)
    store.promote(store.stage(PairRateModel.fit(calendar)))
    return score_panel_pairs(calendar)


def score_latest_batch(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the latest batch with the saved model and write its predicted pairs to ``predictions``."""
    data = DataFolder(spark, data_dir)
    predictions_dir = f"{resolve_output_dir(spark, out_dir)}/{PREDICTIONS}"
    if data.latest_batch_no is not None:
        scored_df = get_or_train_model(data, model_dir).predict_lines(data.latest_batch)
        write_pair_file(
            filter_predicted_purchases(scored_df), predictions_dir, data.latest_batch_no
        )
    return read_pair_files(spark, predictions_dir, data.batch_numbers[-1:])


def backfill_batch_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score all batches, write one output per batch to ``predictions``, and read them back to report counts."""
    data = DataFolder(spark, data_dir)
    predictions_dir = f"{resolve_output_dir(spark, out_dir)}/{PREDICTIONS}"
    scored_df = materialise(
        get_or_train_model(data, model_dir).predict_lines(data.batches)
    )
    write_pair_files(
        filter_predicted_purchases(scored_df), predictions_dir, data.batch_numbers
    )

    outputs = [
        {"batch_no": batch_no, "output_name": PAIR_FILE.format(batch_no)}
        for batch_no in data.batch_numbers
    ]
    written_by_batch = read_pair_files(
        spark, predictions_dir, data.batch_numbers
    ).groupBy("batch_no")
    written_by_batch = written_by_batch.agg(
        count("*").alias("n_pairs"),
        count_distinct("customer_id").alias("n_customers"),
        count_distinct("product_id").alias("n_products"),
    )
    return (
        create_small_df(spark, outputs, "batch_no int, output_name string")
        .join(
            scored_df.groupBy("batch_no").agg(count("*").alias("n_scored")),
            "batch_no",
            "left",
        )
        .join(written_by_batch, "batch_no", "left")
        .fillna(0)
    )


def forecast_next_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict purchases for the week after the latest sale and write the pairs to ``forecasts`` for submission."""
    data = DataFolder(spark, data_dir)
    model = PairRateModel.fit(PurchaseCalendar.of(data.transactions))
    pairs_df = materialise(model.likely_pairs())
    write_pair_file(
        pairs_df,
        f"{resolve_output_dir(spark, out_dir)}/{FORECASTS}",
        data.latest_batch_no or 0,
    )
    return pairs_df.select(
        *PAIR_KEY, week_start_date(model.next_week).alias("week_start"), "probability"
    )


def log_training_run(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and validate the pair-rate model, then log the run and its model under the latest sale date."""
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    run_log = RunLog(store)
    (run_day,) = data.purchases.agg(last_sale_day()).first()
    if run_day is None:
        run_df = run_log.read().limit(0)
    else:
        calendar = PurchaseCalendar.of(data.purchases)
        release = store.stage(PairRateModel.fit(calendar))
        validation_f1 = (
            holdout_confusion(calendar, "valid").select(weighted_f1()).first()[0]
        )
        run_df = run_log.log(run_day, release, validation_f1, EQUIVALENT_TREE_PARAMS)
    return run_df.select("run_name", "kind", "name", "metric_value", "param_value")


def get_or_train_model(data: DataFolder, model_dir: str | None) -> PurchaseModel:
    """Load the current model from ``model_dir``, first training and promoting a pair-rate model if there is none."""
    store = ModelStore(data.spark, resolve_output_dir(data.spark, model_dir))
    release = store.current() or store.promote(
        store.stage(PairRateModel.fit(PurchaseCalendar.of(data.purchases)))
    )
    return store.load(release, data)


def build_offers_from_history(
    data: DataFolder, length: int
) -> tuple[DataFrame, int | None]:
    """Fit the pair-rate model on the history and return the top offers for known customers and the forecast week."""
    model = PairRateModel.fit(PurchaseCalendar.of(data.purchases))
    candidates_df = model.likely_pairs().join(
        data.customers, "customer_id", "left_semi"
    )
    return top_recommendations(candidates_df, data.products, length), model.next_week


def publish_offers(
    offers_df: DataFrame, week: int | None, table_path: str
) -> DataFrame:
    """Overwrite the table's partition for ``week`` with the offers and return them."""
    if week is not None:
        offers_df = write_table(
            offers_df,
            f"{table_path}/week_start={format_epoch_day(week_to_epoch_day(week))}",
        )
    return offers_df.select(
        "customer_id", week_start_date(week).alias("week_start"), *offers_df.columns[1:]
    )
