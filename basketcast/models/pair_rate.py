"""Pair-rate model, equivalent to a fully grown, class-balanced decision tree on pairs seen in training.

Without calendar features, all panel rows of a pair have identical features, so the tree has one leaf per pair.
If the pair has ``p`` positive and ``n`` negative training rows out of ``P`` and ``N`` in total, that leaf's
class-balanced probability is ``pN / (pN + nP)``. The model is therefore a lookup table with one row per pair
with a purchase. Fitting takes one aggregation and scoring takes one join, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, posexplode, try_divide, when

from basketcast.functions import weekbits
from basketcast.functions.values import bigint_literal, total
from basketcast.models.base import PurchaseModel, filter_predicted_purchases
from basketcast.operators.calendars import (
    CalendarStats,
    VersionedCalendar,
    PurchaseCalendar,
)
from basketcast.operators.joins import lookup_join
from basketcast.operators.panels import Panel
from basketcast.runtime import collection_literal, compute_task_count
from basketcast.sources import files
from basketcast.sources.schemas import BATCH_PAIR_KEY, PAIR_KEY
from basketcast.sources.tables import write_table

# Hyperparameters of the equivalent decision tree, as logged to the run table.
EQUIVALENT_TREE_PARAMS = {
    "criterion": "gini",
    "class_weight": "balanced",
    "max_depth": None,
    "min_samples_split": 2,
    "min_samples_leaf": 1,
}

VERSION_ROWS_PER_TASK = 2_000_000

_RATES_SCHEMA = "customer_id bigint, product_id bigint, n_positive bigint, probability double, prediction int"
_TRAINING_STATS_SCHEMA = "struct<start int, stop int, n_weeks bigint, positives double, negatives double, min_positive bigint>"
_METADATA_FILE = "_model.json"
_UNSEEN_PAIR_DEFAULTS = {"n_positive": 0, "probability": 0.0, "prediction": 0}


@dataclass(frozen=True)
class _TrainingStats:
    """The training week range and class counts of a dense panel."""

    start: int
    stop: int
    n_weeks: int
    positives: float
    negatives: float
    min_positive: int

    @classmethod
    def of(cls, calendar_stats: CalendarStats) -> _TrainingStats:
        train_weeks = calendar_stats.time_split.weeks("train")
        n_weeks = calendar_stats.n_weeks(train_weeks)
        positives = calendar_stats.n_positive(train_weeks)
        negatives = calendar_stats.n_pairs * n_weeks - positives
        # pN > nP means the pair has more purchase weeks than the average pair. This form cannot overflow.
        min_positive = positives // calendar_stats.n_pairs + 1 if negatives else 1
        return cls(
            train_weeks.start,
            train_weeks.stop,
            n_weeks,
            float(positives),
            float(negatives),
            min_positive,
        )


def _score_columns(train_stats: Column) -> dict[str, Column]:
    """Build ``probability`` and ``prediction`` for a pair with purchases in ``n_positive`` training weeks."""
    p = col("n_positive")
    pos_weight = p * train_stats["negatives"]
    neg_weight = (train_stats["n_weeks"] - p) * train_stats["positives"]
    return {
        "probability": coalesce(
            try_divide(pos_weight, pos_weight + neg_weight), (p > 0).cast("double")
        ),
        "prediction": (p >= train_stats["min_positive"]).cast("int"),
    }


def _compute_rates(counts: DataFrame, train_stats: Column) -> DataFrame:
    return counts.where(col("n_positive") > 0).withColumns(_score_columns(train_stats))


def score_panel_pairs(calendar: PurchaseCalendar) -> DataFrame:
    """Return training counts and scores for every pair in the dense panel, without shuffling the pairs."""
    pairs_df = Panel.dense(calendar).split("train").pair_totals()
    counts = pairs_df.select(
        *PAIR_KEY,
        "n_positive",
        (col("n_weeks") - col("n_positive")).alias("n_negative"),
    )
    return counts.withColumns(
        _score_columns(
            collection_literal(
                asdict(_TrainingStats.of(calendar.extent)), _TRAINING_STATS_SCHEMA
            )
        )
    )


@dataclass(frozen=True)
class PairRateModel(PurchaseModel):
    """A lookup model. ``rates`` holds the pairs with purchases in the training weeks; all others have probability 0."""

    rates: DataFrame
    n_train_weeks: int
    next_week: int | None

    kind = "pair_rate"

    @classmethod
    def fit(cls, calendar: PurchaseCalendar) -> PairRateModel:
        train_stats = _TrainingStats.of(calendar.extent)
        counts = calendar.pair_counts(
            n_positive=range(train_stats.start, train_stats.stop)
        )
        return cls(
            _compute_rates(
                counts, collection_literal(asdict(train_stats), _TRAINING_STATS_SCHEMA)
            ),
            train_stats.n_weeks,
            calendar.extent.next_week,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairRateModel:
        return cls(
            spark.read.schema(_RATES_SCHEMA).parquet(path),
            **files.read_record(spark, f"{path}/{_METADATA_FILE}"),
        )

    def save(self, path: str) -> None:
        self.rates.write.parquet(path)
        _write_metadata(
            self.rates.sparkSession, path, self.n_train_weeks, self.next_week
        )

    def likely_pairs(self) -> DataFrame:
        """Return all pairs with a predicted purchase, along with their ``probability``."""
        return filter_predicted_purchases(self.rates).select(*PAIR_KEY, "probability")

    def score(self, df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, self.rates, PAIR_KEY)
            .fillna(_UNSEEN_PAIR_DEFAULTS)
            .select(*df.columns, "probability", "prediction")
        )

    def forecast(self, panel: Panel) -> DataFrame:
        return self.likely_partners(panel.customers(), panel.products.keys).select(
            *PAIR_KEY, "probability"
        )

    def likely_partners(
        self, anchors_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Return predicted anchor-candidate pairs. Only pairs in ``rates`` can qualify, so no cross join is needed."""
        (candidate_key,) = candidates_df.columns
        (anchor_key,) = set(PAIR_KEY) - {candidate_key}
        return lookup_join(
            lookup_join(
                self.likely_pairs(), candidates_df, [candidate_key], "left_semi"
            ),
            anchors_df,
            [anchor_key],
            "inner",
        )

    def predict_lines(self, lines: DataFrame) -> DataFrame:
        pairs_df = lines.select(*BATCH_PAIR_KEY).dropna().distinct()
        return (
            pairs_df.join(self.rates, PAIR_KEY, "left")
            .fillna(_UNSEEN_PAIR_DEFAULTS)
            .select(*BATCH_PAIR_KEY, "prediction")
        )


def version_partition_count(
    calendar: VersionedCalendar, versions: Sequence[int]
) -> int:
    """Return the number of partitions needed for one copy of the calendar per version."""
    return compute_task_count(
        calendar.bitmaps.sparkSession,
        calendar.n_rows * len(versions),
        VERSION_ROWS_PER_TASK,
    )


def fit_versions(calendar: VersionedCalendar, versions: Sequence[int]) -> DataFrame:
    """Compute rates for several model versions at once. Each uses the history plus the batches up to its ``version``.

    The calendar is repartitioned by pair before it is exploded by version, so the copies are not shuffled.
    The partition count is based on the exploded size; Spark would size partitions by the shuffle input alone.
    """
    stats_array = collection_literal(
        [asdict(_TrainingStats.of(calendar.extent_through(v))) for v in versions],
        f"array<{_TRAINING_STATS_SCHEMA}>",
    )
    train_stats = stats_array[col("position")]
    exploded_versions = posexplode(
        collection_literal(list(versions), "array<int>")
    ).alias("position", "version")
    partitioned_df = calendar.bitmaps.repartition(
        version_partition_count(calendar, versions), *PAIR_KEY
    )
    versioned_df = partitioned_df.select("*", exploded_versions).where(
        col("arrival") <= col("version")
    )
    n_positive = F.sum(
        bit_count(weekbits.between("bought", train_stats["start"], train_stats["stop"]))
    )
    counts = versioned_df.groupBy(*PAIR_KEY, "position", "version").agg(
        n_positive.alias("n_positive")
    )
    return _compute_rates(counts, train_stats).drop("position")


def save_versions(
    calendar: VersionedCalendar, versions: Sequence[int], path: str
) -> DataFrame:
    """Save the models from ``fit_versions`` in one write, each under ``version_path``, and return their rates."""
    rates_df = write_table(fit_versions(calendar, versions), path, ["version"])
    for version in versions:
        calendar_stats = calendar.extent_through(version)
        _write_metadata(
            rates_df.sparkSession,
            version_path(path, version),
            _TrainingStats.of(calendar_stats).n_weeks,
            calendar_stats.next_week,
        )
    return rates_df


def version_path(path: str, version: int) -> str:
    return f"{path}/version={version}"


def holdout_confusion(
    calendar: PurchaseCalendar, split: str, by: str | None = None
) -> DataFrame:
    """Compute the pair-rate model's confusion matrix on one split of the dense panel, overall or ``by`` an ID column.

    A pair has the same prediction in every week, so its counts follow from its number of purchase weeks. Pairs
    with no purchases are all true negatives and are counted by subtraction.
    """
    calendar_stats = calendar.extent
    train_stats = _TrainingStats.of(calendar.extent)
    holdout_weeks = calendar_stats.time_split.weeks(split)
    n_weeks = bigint_literal(calendar_stats.n_weeks(holdout_weeks))
    pairs_per_group = {
        None: calendar_stats.n_pairs,
        "customer_id": calendar_stats.n_products,
        "product_id": calendar_stats.n_customers,
    }[by]
    is_predicted = col("n_positive") >= train_stats.min_positive
    holdout_positives = col("held_out")
    pairs_df = calendar.pair_counts(
        n_positive=range(train_stats.start, train_stats.stop), held_out=holdout_weeks
    )
    counts = pairs_df.groupBy(*filter(None, [by])).agg(
        total(when(is_predicted, holdout_positives)).alias("tp"),
        total(when(is_predicted, n_weeks - holdout_positives)).alias("fp"),
        total(when(~is_predicted, holdout_positives)).alias("fn"),
    )
    return counts.withColumn(
        "tn", n_weeks * pairs_per_group - col("tp") - col("fp") - col("fn")
    )


def _write_metadata(
    spark: SparkSession, path: str, n_train_weeks: int, next_week: int | None
) -> None:
    files.write_record(
        spark,
        f"{path}/{_METADATA_FILE}",
        {"n_train_weeks": n_train_weeks, "next_week": next_week},
    )
