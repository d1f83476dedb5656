"""Jobs that evaluate predictions on holdout weeks and backtest them against subsequent batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from basketcast.functions.values import safe_divide
from basketcast.models.base import filter_predicted_purchases
from basketcast.models.pair_rate import (
    fit_versions,
    holdout_confusion,
    version_partition_count,
)
from basketcast.models.serving import DEFAULT_TOP_K
from basketcast.operators import backtest, metrics
from basketcast.operators.calendars import (
    HISTORY_BATCH_NO,
    VersionedCalendar,
    PurchaseCalendar,
)
from basketcast.operators.sales import filter_sales
from basketcast.plans.scoring import build_offers_from_history, get_or_train_model
from basketcast.runtime import materialise, create_small_df, union_with_label, union_all
from basketcast.sources.inputs import DataFolder
from basketcast.sources.pair_files import parse_pair_lines
from basketcast.sources.schemas import BATCH_PAIR_KEY, PAIR_KEY

SEGMENT_ATTRIBUTES = {
    "customer_id": ["customer_type", "region_id"],
    "product_id": ["brand", "package"],
}


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair-rate model's per-class precision, recall and F1 on the validation and test splits."""
    calendar = PurchaseCalendar.of(DataFolder(spark, data_dir).purchases)
    counts = union_with_label(
        "split",
        {split: holdout_confusion(calendar, split) for split in ("valid", "test")},
    )
    return metrics.class_report(counts.where(metrics.row_count() > 0))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pair-rate model's validation metrics by customer type, region, brand and package to detect bias."""
    data = DataFolder(spark, data_dir)
    calendar = PurchaseCalendar.of(data.purchases)
    confusion_df = union_all(
        data.dimensions.describe(
            holdout_confusion(calendar, "valid", by=key), key, attributes
        )
        for key, attributes in SEGMENT_ATTRIBUTES.items()
    )
    by_segment = confusion_df.groupBy(
        "attribute", col("value").alias("attribute_value"), "is_missing"
    )
    counts = by_segment.agg(*(F.sum(name).alias(name) for name in metrics.CELLS)).where(
        metrics.row_count() > 0
    )
    predicted_rate = safe_divide(col("tp") + col("fp"), metrics.row_count())
    return counts.withColumns(
        metrics.class_scores(1) | {"predicted_rate": predicted_rate}
    ).drop("f1")


def realised_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct purchases in each weekly batch, used as ground truth for backtesting."""
    return backtest.get_realised_sales(DataFolder(spark, data_dir).batches)


def backtest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the submitted predictions for each batch."""
    data = DataFolder(spark, data_dir)
    return backtest.backtest(
        parse_pair_lines(data.submitted_lines), data.batches, data.batch_list
    )


def backtest_own_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall and F1 of the pairs that the batch scorer publishes with the saved model.

    Candidates come from the batch's own lines, so precision is close to 1 regardless of the model. Recall
    measures the fraction of actual purchases that the model predicted.
    """
    data = DataFolder(spark, data_dir)
    predictions = filter_predicted_purchases(
        get_or_train_model(data, model_dir).predict_lines(data.batches)
    )
    return backtest.backtest(predictions, data.batches, data.batch_list)


def pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch's predicted or realised pairs as hits (TP), false alarms (FP) or misses (FN)."""
    data = DataFolder(spark, data_dir)
    submitted_df = parse_pair_lines(data.submitted_lines).where(
        col("batch_no").isin(data.batch_numbers)
    )
    return backtest.match_pairs(submitted_df, filter_sales(data.batches)).withColumn(
        "outcome", backtest.classify_outcome()
    )


def backtest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report per batch from its predicted and realised pairs, which have no true negatives."""
    outcomes = pair_outcomes(spark, data_dir)
    return metrics.class_report(
        metrics.confusion(outcomes, "batch_no", truth="y_true", prediction="y_pred")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, compare a model trained only on the history with one retrained on all previously delivered data."""
    data = DataFolder(spark, data_dir)
    versions = [HISTORY_BATCH_NO, *data.batch_numbers[:-1]]
    scenarios = [
        {"batch_no": batch_no, "policy": policy, "version": version}
        for batch_no, previous_batch_no in zip(data.batch_numbers, versions)
        for policy, version in (
            ("frozen", HISTORY_BATCH_NO),
            ("retrained", previous_batch_no),
        )
    ]
    scenarios = create_small_df(
        spark, scenarios, "batch_no int, policy string, version int"
    )
    calendar = VersionedCalendar.of(data.transactions)
    forecasts = filter_predicted_purchases(fit_versions(calendar, versions))
    forecasts = materialise(
        forecasts.select("version", *PAIR_KEY, lit(True).alias("forecast"))
    )

    actuals = (
        filter_sales(data.batches)
        .select(*BATCH_PAIR_KEY)
        .distinct()
        .join(scenarios, "batch_no")
    )
    join_keys = ["version", *PAIR_KEY]
    n_partitions = version_partition_count(calendar, versions)
    joined_df = actuals.repartition(n_partitions, *join_keys).join(
        forecasts.repartition(n_partitions, *join_keys), join_keys, "left"
    )
    by_scenario = joined_df.groupBy("batch_no", "policy")
    hit_counts = by_scenario.agg(
        count("*").alias("n_realised_pairs"), count("forecast").alias("n_hits")
    )
    forecast_counts = forecasts.groupBy("version").agg(count("*").alias("n_predicted"))
    counts = (
        scenarios.join(forecast_counts, "version", "left")
        .join(hit_counts, ["batch_no", "policy"], "left")
        .fillna(0)
    )
    return counts.select(
        "batch_no", "policy", *backtest.PAIR_COUNT_COLUMNS
    ).withColumns(backtest.pair_metric_exprs(recall="recall"))


def priority_list_hit_rate(
    spark: SparkSession, data_dir: str, length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute how often products on the weekly priority list were purchased, by batch and rank."""
    data = DataFolder(spark, data_dir)
    offers, _ = build_offers_from_history(data, length)
    return backtest.compute_offer_hit_rates(
        materialise(offers.select(*PAIR_KEY, "rank")),
        data.batches,
        data.batch_list,
        length,
    )
