"""Model registry and training run log."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.functions.dates import format_epoch_day
from basketcast.models.base import PurchaseModel
from basketcast.models.classifier import LearnedModel
from basketcast.models.pair_rate import PairRateModel
from basketcast.runtime import create_small_df
from basketcast.sources.files import Journal
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import Schema, to_ddl
from basketcast.sources.tables import read_table, replace_partitions

RUN_LOG_SCHEMA: Schema = {
    "kind": "string",
    "name": "string",
    "metric_value": "double",
    "param_value": "string",
    "model_path": "string",
    "run_name": "string",
    "variant": "string",
}


@dataclass(frozen=True)
class ModelVersion:
    """Metadata of a saved model: its folder within the store, drift baseline and latest training batch.

    ``decision`` identifies the drift decision that triggered training, if any.
    """

    kind: str
    folder: str
    baseline_mean: float | None = None
    batch_no: int | None = None
    decision: str | None = None


class ModelStore:
    """A registry of saved models, in which the most recently promoted version of each kind is current.

    Each model is written to its own folder and becomes active only when a single small record references both it
    and its baseline. Readers therefore never see a partially written model, or a new model with a stale baseline.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._releases = Journal(spark, f"{path}/releases")

    def new_folder(self) -> str:
        return f"fitted/{uuid.uuid4().hex}"

    def path_of(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def stage(
        self,
        model: PurchaseModel,
        baseline_mean: float | None = None,
        batch_no: int | None = None,
    ) -> ModelVersion:
        """Save a model without promoting it."""
        version = ModelVersion(model.kind, self.new_folder(), baseline_mean, batch_no)
        model.save(self.path_of(version.folder))
        return version

    def promote(self, version: ModelVersion) -> ModelVersion:
        """Make a saved model the current version of its kind."""
        last_seq = max(map(int, self._releases.names()), default=0)
        self._releases.add(f"{last_seq + 1:09d}", asdict(version))
        return version

    def releases(self) -> Iterator[ModelVersion]:
        """Iterate over all promoted versions, latest first."""
        return (
            ModelVersion(**self._releases.read(name))
            for name in reversed(self._releases.names())
        )

    def latest(self, kind: str) -> ModelVersion | None:
        return next(
            (version for version in self.releases() if version.kind == kind), None
        )

    def current(self) -> ModelVersion | None:
        """Return the version to score with, falling back to a pair-rate model if there is no learned one."""
        return self.latest(LearnedModel.kind) or self.latest(PairRateModel.kind)

    def load(self, version: ModelVersion, data: DataFolder) -> PurchaseModel:
        """Load a saved model. ``data`` only supplies the dimension attributes that a learned model needs for scoring."""
        if version.kind == PairRateModel.kind:
            return PairRateModel.load(self.spark, self.path_of(version.folder))
        return LearnedModel.load(self.path_of(version.folder), data.dimensions)


class RunLog:
    """A table of training runs with one row per metric or parameter, including the run's model path.

    A run is identified by its name and a ``variant`` that distinguishes runs on the same day. Each run has its
    own partition, so logging it again overwrites only that run.
    """

    def __init__(self, store: ModelStore):
        self.store = store
        self.path = store.path_of("runs")

    def log(
        self,
        epoch_day: int,
        version: ModelVersion,
        validation_f1: float,
        parameters: dict[str, Any],
    ) -> DataFrame:
        """Log a run for ``epoch_day`` (days since 1970-01-01) and return its stored rows."""
        run_name = f"tree_run_{format_epoch_day(epoch_day).replace('-', '')}"
        variant = f"{version.kind}-{'history' if version.batch_no is None else version.batch_no}"
        run = {
            "run_name": run_name,
            "variant": variant,
            "model_path": self.store.path_of(version.folder),
        }
        entries = [
            run
            | {"kind": "metric", "name": "f1_score_val", "metric_value": validation_f1}
        ]
        for name, value in parameters.items():
            entries.append(
                run | {"kind": "param", "name": name, "param_value": str(value)}
            )
        replace_partitions(
            create_small_df(self.store.spark, entries, to_ddl(RUN_LOG_SCHEMA)),
            self.path,
            ["run_name", "variant"],
        )
        return self.read().where(
            (col("run_name") == run_name) & (col("variant") == variant)
        )

    def read(self) -> DataFrame:
        return read_table(self.store.spark, self.path, RUN_LOG_SCHEMA)
