"""Prediction refresh jobs: check a batch for drift, retrain if it has drifted, and score it.

Both jobs persist one record per decision, so an interrupted run can be safely restarted.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketcast.models import pair_rate
from basketcast.models.base import PurchaseModel, filter_predicted_purchases
from basketcast.models.classifier import LearnedModel
from basketcast.models.production import ProductionFit
from basketcast.models.store import ModelStore, ModelVersion
from basketcast.operators.calendars import (
    HISTORY_BATCH_NO,
    VersionedCalendar,
    PurchaseCalendar,
)
from basketcast.operators.drift import (
    DRIFT_THRESHOLD,
    has_drifted,
    compute_quantity_means,
)
from basketcast.operators.panels import Panel
from basketcast.plans.production import validate_and_promote
from basketcast.plans.scoring import PREDICTIONS
from basketcast.runtime import materialise, resolve_output_dir, create_small_df
from basketcast.sources.files import Journal
from basketcast.sources.inputs import DataFolder
from basketcast.sources.pair_files import (
    read_pair_files,
    write_pair_file,
    write_pair_files,
)
from basketcast.sources.schemas import BATCH_PAIR_KEY, PAIR_KEY

_REPLAY_SCHEMA = "batch_no int, old_mean double, new_mean double, action string, model_batch int, n_pairs bigint"


@dataclass(frozen=True)
class RetrainDecision:
    """Retraining decision for a batch. ``model_batch`` is the latest batch in the scoring model's training data."""

    batch_no: int | None
    old_mean: float | None
    new_mean: float | None
    action: str
    model_batch: int | None

    @classmethod
    def take(
        cls,
        batch_no: int | None,
        old_mean: float | None,
        new_mean: float | None,
        model_batch: int | None,
        threshold: float,
    ) -> RetrainDecision:
        if has_drifted(old_mean, new_mean, threshold):
            return cls(batch_no, old_mean, new_mean, "retrain", batch_no)
        return cls(batch_no, old_mean, new_mean, "keep", model_batch)

    @property
    def retrains(self) -> bool:
        return self.action == "retrain"


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Retrain the tree if the latest batch has drifted, and write the batch's predicted pairs to ``predictions``.

    Uses the promoted tree's baseline, falling back to the data folder's. If there are no batches, next week's
    forecast is written as batch 0. Returns every pair in the batch with its prediction and the retraining decision.
    The tree is fitted on all training rows unless capped by ``max_train_rows``.
    """
    data = DataFolder(spark, data_dir)
    data.core_tables()
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    predictions_dir = f"{resolve_output_dir(spark, out_dir)}/{PREDICTIONS}"

    decision_id, decision = _get_or_create_decision(data, store, threshold)
    if decision.retrains and all(
        model_version.decision != decision_id for model_version in store.releases()
    ):
        fit = ProductionFit.of(
            data.transactions, data.dimensions, max_train_rows=max_train_rows
        )
        validate_and_promote(fit, data, store, decision_id)
        model = fit.model
    else:
        model = _get_or_train_tree(data, store, decision.old_mean, max_train_rows)

    scored_df = materialise(model.predict_lines(data.latest_batch))
    if decision.batch_no is None:
        write_pair_file(
            model.forecast(Panel.dense(PurchaseCalendar.of(data.purchases))),
            predictions_dir,
            0,
        )
    else:
        write_pair_file(
            filter_predicted_purchases(scored_df), predictions_dir, decision.batch_no
        )
    return scored_df.select(
        *BATCH_PAIR_KEY,
        lit(decision.old_mean).cast("double").alias("old_mean"),
        lit(decision.new_mean).cast("double").alias("new_mean"),
        lit(decision.action).alias("action"),
        "prediction",
    )


def refresh_replay(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Replay the refresh cycle over all batches in order with the pair-rate model, and return the decisions.

    Decisions depend only on mean quantities, so they are computed up front. All required models are then
    fitted, and all batches scored, in a single pass over the data instead of one pass per batch.
    """
    data = DataFolder(spark, data_dir)
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    replay_journal = Journal(spark, store.path_of("replayed"))
    decisions, baselines = _replay_decisions(data, threshold)
    pending = [
        decision
        for decision in decisions
        if str(decision.batch_no) not in replay_journal
    ]
    if pending:
        versions_dir = store.new_folder()
        predictions_dir = f"{resolve_output_dir(spark, out_dir)}/{PREDICTIONS}"
        pair_counts = _fit_and_score(
            data, pending, store.path_of(versions_dir), predictions_dir
        )
        for decision in pending:
            batch_no = decision.batch_no
            current_version = store.latest(pair_rate.PairRateModel.kind)
            if decision.retrains and not (
                current_version and current_version.batch_no == batch_no
            ):
                model_path = pair_rate.version_path(versions_dir, batch_no)
                store.promote(
                    ModelVersion(
                        pair_rate.PairRateModel.kind,
                        model_path,
                        baselines[batch_no],
                        batch_no,
                    )
                )
            replay_journal.add(
                str(batch_no),
                asdict(decision) | {"n_pairs": pair_counts.get(batch_no, 0)},
            )
    return create_small_df(
        spark,
        [replay_journal.read(str(decision.batch_no)) for decision in decisions],
        _REPLAY_SCHEMA,
    )


def _get_or_create_decision(
    data: DataFolder, store: ModelStore, threshold: float
) -> tuple[str, RetrainDecision]:
    """Return the decision ID and retraining decision for the latest batch, recording the decision if it is new.

    Retraining replaces the baseline, so a rerun must read the recorded decision instead of recomputing it.
    A batch that has since gained rows is re-evaluated.
    """
    n_rows, new_mean = compute_quantity_means(data.latest_batch).first()
    decision_journal = Journal(data.spark, store.path_of("decisions"))
    decision_id = f"batch-{data.latest_batch_no}-lines-{n_rows}"
    if decision_id not in decision_journal:
        current_version = store.latest(LearnedModel.kind) or ModelVersion(
            kind="", folder=""
        )
        old_mean = (
            data.baseline_mean
            if current_version.baseline_mean is None
            else current_version.baseline_mean
        )
        decision = RetrainDecision.take(
            data.latest_batch_no,
            old_mean,
            new_mean,
            current_version.batch_no,
            threshold,
        )
        decision_journal.add(decision_id, asdict(decision))
    return decision_id, RetrainDecision(**decision_journal.read(decision_id))


def _get_or_train_tree(
    data: DataFolder,
    store: ModelStore,
    baseline: float | None,
    max_train_rows: int | None,
) -> PurchaseModel:
    """Load the promoted tree. If there is none, train one on history only and promote it with the existing baseline."""
    model_version = store.latest(LearnedModel.kind)
    if model_version is not None:
        return store.load(model_version, data)
    model = ProductionFit.of(
        data.purchases, data.dimensions, max_train_rows=max_train_rows
    ).model
    store.promote(store.stage(model, baseline))
    return model


def _replay_decisions(
    data: DataFolder, threshold: float
) -> tuple[list[RetrainDecision], dict[int, float | None]]:
    """Return each batch's decision, and the new baseline (cumulative mean) for each batch that triggers retraining."""
    means = compute_quantity_means(
        data.transactions.fillna(HISTORY_BATCH_NO, ["batch_no"]), "batch_no"
    )
    decisions, baselines = [], {}
    baseline = data.baseline_mean
    model_batch = None
    running_count = 0
    running_sum = 0.0
    for batch_no, n_rows, mean in sorted(means.collect()):
        running_count = running_count + n_rows
        running_sum = running_sum + n_rows * (mean or 0.0)
        if batch_no == HISTORY_BATCH_NO:
            continue
        decisions.append(
            RetrainDecision.take(batch_no, baseline, mean, model_batch, threshold)
        )
        if decisions[-1].retrains:
            baseline = baselines[batch_no] = (
                running_sum / running_count if running_count else None
            )
            model_batch = batch_no
    return decisions, baselines


def _fit_and_score(
    data: DataFolder, decisions: list[RetrainDecision], versions_dir: str, folder: str
) -> dict[int, int]:
    """Fit and save the required model versions, write each batch's predicted pairs, and return pair counts by batch."""
    version_by_batch = {
        decision.batch_no: (
            HISTORY_BATCH_NO if decision.model_batch is None else decision.model_batch
        )
        for decision in decisions
    }
    rates = pair_rate.save_versions(
        VersionedCalendar.of(data.transactions),
        sorted(set(version_by_batch.values())),
        versions_dir,
    )
    version_rows = [
        {"batch_no": batch_no, "version": version}
        for batch_no, version in version_by_batch.items()
    ]
    versions_df = create_small_df(data.spark, version_rows, "batch_no int, version int")
    pairs = (
        data.batches.select(*BATCH_PAIR_KEY).distinct().join(versions_df, "batch_no")
    )
    write_pair_files(
        pairs.join(
            filter_predicted_purchases(rates), ["version", *PAIR_KEY], "left_semi"
        ),
        folder,
        list(version_by_batch),
    )
    return dict(
        read_pair_files(data.spark, folder, list(version_by_batch))
        .groupBy("batch_no")
        .count()
        .collect()
    )
