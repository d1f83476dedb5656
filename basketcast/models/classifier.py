"""Fitted classifiers bundled with their feature preprocessors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, rint

from basketcast.functions.dates import week_start_date
from basketcast.models import linear, trees
from basketcast.models.base import PurchaseModel, filter_predicted_purchases
from basketcast.models.preparation import FeaturePreprocessor
from basketcast.models.training import TrainingSet
from basketcast.models.trees import LEAF_DIGITS, TreeEnsemble
from basketcast.operators.dimensions import Dimensions
from basketcast.operators.panels import Panel
from basketcast.sources import files
from basketcast.sources.schemas import PAIR_KEY


class Learner(Protocol):
    def fit(
        self, training_set: TrainingSet
    ) -> Model | TreeEnsemble | linear.LinearModel: ...


@dataclass(frozen=True)
class Classifier:
    """A fitted model or a constant probability, together with its feature preprocessor."""

    preparation: FeaturePreprocessor
    model: Model | TreeEnsemble | linear.LinearModel | float

    @classmethod
    def fit(cls, learner: Learner, training_set: TrainingSet) -> Classifier:
        """Fit ``learner``, falling back to a constant probability if there are fewer than two classes."""
        if training_set.balance.n_classes < 2:
            return cls(
                training_set.preparation, float(training_set.balance.n_positive > 0)
            )
        with training_set.stored() as stored_set:
            return cls(training_set.preparation, learner.fit(stored_set))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        preprocessor = FeaturePreprocessor.load(spark, path)
        if files.exists(spark, f"{path}/constant.json"):
            return cls(
                preprocessor,
                files.read_record(spark, f"{path}/constant.json")["probability"],
            )
        if files.exists(spark, f"{path}/{trees.METADATA_FILE}"):
            return cls(preprocessor, TreeEnsemble.load(spark, path))
        if files.exists(spark, f"{path}/{linear.MODEL_FILE}"):
            return cls(preprocessor, linear.LinearModel.load(spark, path))
        return cls(preprocessor, PipelineModel.load(f"{path}/mllib").stages[0])

    def save(self, spark: SparkSession, path: str) -> None:
        self.preparation.save(spark, path)
        if isinstance(self.model, float):
            files.write_record(
                spark, f"{path}/constant.json", {"probability": self.model}
            )
        elif isinstance(self.model, Model):
            PipelineModel([self.model]).save(f"{path}/mllib")
        else:
            self.model.save(path)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score rows enriched with dimension attributes, returning ``keep_cols``, ``probability`` and ``prediction``."""
        return self.score_encoded(self.preparation.encode(df), keep_cols)

    def score_encoded(
        self, encoded_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Like ``score``, but for rows that the preprocessor has already encoded."""
        if isinstance(self.model, float):
            scored_df = encoded_df.withColumn("probability", lit(self.model))
        elif isinstance(self.model, Model):
            scored_df = self.model.transform(
                self.preparation.assemble(encoded_df).select(*keep_cols, "features")
            )
            scored_df = scored_df.withColumn("probability", self._probability())
        else:
            scored_df = encoded_df.withColumn(
                "probability", self.model.probability(self.preparation)
            )
        return scored_df.select(
            *keep_cols,
            "probability",
            (col("probability") > 0.5).cast("int").alias("prediction"),
        )

    def _probability(self) -> Column:
        if isinstance(self.model, DecisionTreeRegressionModel):
            # Round so that floating-point error in the weight sums cannot make a pure leaf look impure.
            return least(
                F.abs(rint(col("prediction") * 10**LEAF_DIGITS) / 10**LEAF_DIGITS),
                lit(1.0),
            )
        return vector_to_array(col("probability"))[1]


@dataclass(frozen=True)
class LearnedModel(PurchaseModel):
    """A classifier that joins dimension attributes before scoring. Supports cold-start customers and products."""

    classifier: Classifier
    dimensions: Dimensions
    next_week: int | None

    kind = "learned"

    @classmethod
    def load(cls, path: str, dimensions: Dimensions) -> LearnedModel:
        spark = dimensions.customers.sparkSession
        return cls(
            Classifier.load(spark, path),
            dimensions,
            **files.read_record(spark, f"{path}/model.json"),
        )

    @property
    def date_keys(self) -> list[str]:
        return ["week_start"] if self.classifier.preparation.uses_calendar else []

    def score(self, df: DataFrame) -> DataFrame:
        return self.classifier.score(self.dimensions.enrich(df), df.columns)

    def forecast(self, panel: Panel) -> DataFrame:
        next_week_start = week_start_date(max(panel.week_sizes, default=0) + 1)
        return filter_predicted_purchases(
            self.classifier.score(
                panel.pairs(self.dimensions).withColumn("week_start", next_week_start),
                PAIR_KEY,
            )
        )

    def save(self, path: str) -> None:
        spark = self.dimensions.customers.sparkSession
        self.classifier.save(spark, path)
        files.write_record(spark, f"{path}/model.json", {"next_week": self.next_week})
