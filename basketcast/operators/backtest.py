"""Backtest predicted customer-product pairs against realised purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, to_date, when

from basketcast.functions.values import safe_divide
from basketcast.operators.sales import filter_sales
from basketcast.runtime import materialise
from basketcast.sources.schemas import BATCH_PAIR_KEY, PAIR_KEY

PAIR_COUNT_COLUMNS = ["n_predicted", "n_realised_pairs", "n_hits"]


def get_realised_sales(batches: DataFrame) -> DataFrame:
    """Return sales deduplicated by batch, pair and timestamp. Late-arriving lines count towards their arrival batch."""
    return filter_sales(batches).select(*BATCH_PAIR_KEY, "purchase_date").distinct()


def match_pairs(predicted: DataFrame, realised: DataFrame) -> DataFrame:
    """Return ``y_true`` and ``y_pred`` for each batch and pair in either input. Inputs may contain duplicates.

    A single aggregation over the union replaces two deduplications and a full outer join.
    """
    labels = realised.select(
        *BATCH_PAIR_KEY, lit(1).alias("y_true"), lit(0).alias("y_pred")
    )
    predictions = predicted.select(
        *BATCH_PAIR_KEY, lit(0).alias("y_true"), lit(1).alias("y_pred")
    )
    return (
        labels.unionByName(predictions)
        .groupBy(*BATCH_PAIR_KEY)
        .agg(*(F.max(y).alias(y) for y in ("y_true", "y_pred")))
    )


def classify_outcome() -> Column:
    """Classify a matched pair as ``hit``, ``miss`` or ``false_alarm``."""
    return (
        when(col("y_true") == 0, "false_alarm")
        .when(col("y_pred") == 0, "miss")
        .otherwise("hit")
    )


def count_pairs(matched: DataFrame) -> DataFrame:
    """Count the predicted, realised and correctly predicted pairs in each batch."""
    return matched.groupBy("batch_no").agg(
        F.sum("y_pred").alias("n_predicted"),
        F.sum("y_true").alias("n_realised_pairs"),
        F.sum(col("y_true") * col("y_pred")).alias("n_hits"),
    )


def pair_metric_exprs(recall: str = "recall_pairs") -> dict[str, Column]:
    """Build precision, recall and F1 expressions from the pair counts. A zero denominator yields 0."""
    n_predicted, n_realised, n_hits = map(col, PAIR_COUNT_COLUMNS)
    return {
        "precision": safe_divide(n_hits, n_predicted),
        recall: safe_divide(n_hits, n_realised),
        "f1": safe_divide(2 * n_hits, n_predicted + n_realised),
    }


def backtest(
    predicted: DataFrame, batches: DataFrame, batch_list: DataFrame
) -> DataFrame:
    """Compute the date range, counts and metrics for every batch in ``batch_list``.

    ``recall`` divides hits by distinct purchase events, so repeat purchases lower it even when the pair
    was predicted. ``recall_pairs`` divides by distinct pairs and is consistent with ``f1``.
    """
    realised = get_realised_sales(batches)
    purchase_stats = realised.groupBy("batch_no").agg(
        to_date(F.min("purchase_date")).alias("min_date"),
        to_date(F.max("purchase_date")).alias("max_date"),
        count("*").alias("n_realised"),
    )
    pair_counts = count_pairs(match_pairs(predicted, realised))
    count_cols = ["n_predicted", "n_realised", "n_realised_pairs", "n_hits"]
    report = (
        batch_list.join(purchase_stats, "batch_no", "left")
        .join(pair_counts, "batch_no", "left")
        .fillna(0, count_cols)
    )
    report = report.withColumns(
        pair_metric_exprs() | {"recall": safe_divide("n_hits", "n_realised")}
    )
    return report.select(
        "batch_no",
        "min_date",
        "max_date",
        *count_cols,
        "precision",
        "recall",
        "recall_pairs",
        "f1",
    )


def compute_offer_hit_rates(
    offers: DataFrame, batches: DataFrame, batch_list: DataFrame, max_rank: int
) -> DataFrame:
    """Compute hit rates per batch and rank, over all offers and over offers to customers who bought in the batch."""
    purchased_pairs = materialise(
        filter_sales(batches).select(*BATCH_PAIR_KEY).distinct()
    )
    buyers = purchased_pairs.select("batch_no", "customer_id").distinct()
    group_keys = ["batch_no", "rank"]
    offer_counts = offers.groupBy("rank").agg(count("*").alias("n_offers"))
    active_counts = (
        offers.join(buyers, "customer_id")
        .groupBy(*group_keys)
        .agg(count("*").alias("n_active"))
    )
    hit_counts = (
        offers.join(purchased_pairs, PAIR_KEY)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_hits"))
    )
    batch_ranks = batch_list.withColumn(
        "rank", explode(sequence(lit(1), lit(max_rank)))
    )
    counts = (
        batch_ranks.join(offer_counts, "rank", "left")
        .join(active_counts, group_keys, "left")
        .join(hit_counts, group_keys, "left")
        .fillna(0)
    )
    return counts.withColumns(
        {
            "hit_rate": safe_divide("n_hits", "n_offers"),
            "active_hit_rate": safe_divide("n_hits", "n_active"),
        }
    )
