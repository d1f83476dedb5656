"""The model interface used by the scoring and serving jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketcast.functions.dates import week_start
from basketcast.operators.joins import KeySet
from basketcast.operators.panels import Panel
from basketcast.sources.schemas import BATCH_PAIR_KEY, PAIR_KEY


class PurchaseModel(ABC):
    """Predicts whether a customer buys a product in a given week.

    ``next_week`` is the week number following the last sale in the model's input data.
    """

    kind: str
    next_week: int | None

    @property
    def date_keys(self) -> list[str]:
        """``["week_start"]`` if predictions depend on the week; otherwise empty, so each pair is scored only once."""
        return []

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to rows with ``customer_id``, ``product_id`` and the date keys."""

    @abstractmethod
    def save(self, path: str) -> None:
        """Write all artifacts required for scoring to a new directory."""

    @abstractmethod
    def forecast(self, panel: Panel) -> DataFrame:
        """Return the panel's customer-product pairs with a predicted purchase in the week after the panel ends."""

    def likely_partners(self, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
        """Cross join ``anchors`` (one id of the pair) with ``candidates`` (the other) and keep predicted purchases."""
        return filter_predicted_purchases(
            self.score(KeySet(candidates).spread(anchors))
        )

    def predict_lines(self, lines: DataFrame) -> DataFrame:
        """Predict per batch and pair: 1 if any of its order lines is a predicted purchase, regardless of quantity."""
        valid_lines = lines.dropna(subset=PAIR_KEY).withColumn(
            "week_start", week_start("purchase_date")
        )
        scored = self.score(
            valid_lines.select(*BATCH_PAIR_KEY, *self.date_keys).distinct()
        )
        return scored.groupBy(*BATCH_PAIR_KEY).agg(
            F.max("prediction").alias("prediction")
        )


def filter_predicted_purchases(scored: DataFrame) -> DataFrame:
    """Keep the rows with a predicted purchase and drop the ``prediction`` column."""
    return scored.where(col("prediction") == 1).drop("prediction")
