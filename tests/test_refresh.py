"""Tests for model refresh: the keep and retrain branches, and recovery after a failure."""

import pytest

from basketcast.models.store import ModelStore, RunLog
from basketcast.plans import refresh, refresh_sql, scoring, serving
from basketcast.sources.files import Journal
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import PAIR_KEY, InputError
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.folders import (
    read_csv_pairs,
    get_file_mtimes,
    make_learnable_tables,
    write_folder,
)
from tests.stops import stopped_at


def write_habit_data_with_batches(data_dir, *batch_names):
    tables = make_learnable_tables()
    batch_rows = [row for row in tables["purchase_batches"] if row[0] in batch_names]
    return write_folder(data_dir, tables | {"purchase_batches": batch_rows})


def test_refresh_writes_nothing_when_input_is_missing(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in make_learnable_tables().items()
        if name != "customers"
    }
    data_dir = write_folder(tmp_path / "data", tables)
    with pytest.raises(InputError, match="customers"):
        refresh.daily_refresh(spark, data_dir, tmp_path / "models", tmp_path / "out")
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


def test_refresh_keeps_model_until_drift_is_detected(spark, habit_dir, tmp_path):
    model_dir = tmp_path / "models"
    predictions_dir = tmp_path / "predictions"
    store = ModelStore(spark, str(model_dir))

    assert (
        refresh.daily_refresh(
            spark, write_habit_data_with_batches(tmp_path / "day0"), model_dir, tmp_path
        ).count()
        == 0
    )
    assert len(read_csv_pairs(predictions_dir / "pares_pred_batch_t0.csv")) == 48
    initial_release = store.current()
    initial_mtimes = get_file_mtimes(model_dir / "fitted")

    no_drift_df = refresh.daily_refresh(
        spark,
        write_habit_data_with_batches(tmp_path / "day1", "batch_t1.parquet"),
        model_dir,
        tmp_path,
    )
    assert set(
        collect_sorted_tuples(no_drift_df, "batch_no", "old_mean", "new_mean", "action")
    ) == {(1, 2.0, 2.0, "keep")}
    assert (store.current(), get_file_mtimes(model_dir / "fitted")) == (
        initial_release,
        initial_mtimes,
    )

    drift_df = refresh.daily_refresh(spark, habit_dir, model_dir, tmp_path)
    assert set(
        collect_sorted_tuples(drift_df, "batch_no", "old_mean", "new_mean", "action")
    ) == {(2, 2.0, 3.0, "retrain")}
    assert (777, 888) in collect_sorted_tuples(drift_df, *PAIR_KEY)
    assert read_csv_pairs(
        predictions_dir / "pares_pred_batch_t2.csv"
    ) == collect_sorted_tuples(drift_df.where("prediction = 1"), *PAIR_KEY)
    assert store.current().batch_no == 2 and 2.0 < store.current().baseline_mean < 2.1


def test_failed_refresh_resumes_without_retraining_twice(spark, habit_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with stopped_at(ModelStore, "promote"):
        refresh.daily_refresh(spark, habit_dir, tmp_path, tmp_path)
    assert store.current() is None
    with stopped_at(refresh, "write_pair_file"):
        refresh.daily_refresh(spark, habit_dir, tmp_path, tmp_path)
    release = store.current()

    resumed_df = refresh.daily_refresh(spark, habit_dir, tmp_path, tmp_path)
    assert set(collect_sorted_tuples(resumed_df, "old_mean", "action")) == {
        (2.0, "retrain")
    }
    written_pairs = read_csv_pairs(tmp_path / "predictions/pares_pred_batch_t2.csv")
    assert written_pairs == collect_sorted_tuples(
        resumed_df.where("prediction = 1"), *PAIR_KEY
    )
    assert store.current() == release
    assert collect_sorted_tuples(
        RunLog(store).read().where("kind = 'metric'"), "model_path"
    ) == [(store.path_of(release.folder),)]
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/decisions"), "batch_no", "action"
    ) == [(2, "retrain")]


def test_scoring_job_does_not_suppress_retraining_or_replace_retrained_model(
    spark, habit_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with stopped_at(refresh.ProductionFit, "of"):
        refresh.daily_refresh(spark, habit_dir, tmp_path, tmp_path)
    serving.predict_requests(spark, habit_dir, tmp_path)
    assert set(
        collect_sorted_tuples(
            refresh.daily_refresh(spark, habit_dir, tmp_path, tmp_path), "action"
        )
    ) == {("retrain",)}
    scoring.pair_rate_model(spark, habit_dir, tmp_path)
    assert (store.current().kind, store.current().batch_no) == ("learned", 2)
    assert 2.0 < store.current().baseline_mean < 2.1


def test_refresh_without_drift_uses_tree_after_scoring_job(spark, tmp_path):
    tables = make_learnable_tables() | {
        "purchase_batches": [("batch_t1.parquet", 13, 101, 1, 0, 2.0)]
    }
    data_dir = write_folder(tmp_path / "data", tables)
    store = ModelStore(spark, str(tmp_path))
    serving.predict_requests(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(
        refresh.daily_refresh(spark, data_dir, tmp_path, tmp_path),
        "action",
        "prediction",
    ) == [("keep", 1)]
    assert (store.current().kind, store.current().baseline_mean) == ("learned", 2.0)


@pytest.mark.parametrize("journal", ["releases", "replayed"])
def test_failed_replay_resumes_with_same_result(spark, sample_dir, tmp_path, journal):
    def is_sixth_batch(self, name, record):
        return self.folder.endswith(journal) and record["batch_no"] == 6

    with stopped_at(Journal, "add", is_sixth_batch):
        refresh.refresh_replay(spark, sample_dir, tmp_path, tmp_path)
    mtimes_before_resume = get_file_mtimes(
        tmp_path / "predictions/pares_pred_batch_t5.csv"
    )

    decisions_df = refresh.refresh_replay(spark, sample_dir, tmp_path, tmp_path)
    assert_same_rows(decisions_df, run_sql(refresh_sql.REPLAYED_DECISIONS, sample_dir))
    assert (
        get_file_mtimes(tmp_path / "predictions/pares_pred_batch_t5.csv")
        == mtimes_before_resume
    )
    for batch_no, n_pairs in collect_sorted_tuples(decisions_df, "batch_no", "n_pairs"):
        assert (
            len(
                read_csv_pairs(
                    tmp_path / f"predictions/pares_pred_batch_t{batch_no}.csv"
                )
            )
            == n_pairs
        )
    releases_df = spark.read.json(f"{tmp_path}/releases")
    assert collect_sorted_tuples(releases_df, "batch_no") == collect_sorted_tuples(
        decisions_df.where("action = 'retrain'"), "batch_no"
    )


def test_replay_leaves_last_retrained_model_as_current_release(
    spark, habit_dir, tmp_path
):
    refresh.refresh_replay(spark, habit_dir, tmp_path)
    store = ModelStore(spark, str(tmp_path))
    model = store.load(store.current(), DataFolder(spark, habit_dir))
    assert_same_rows(
        model.likely_pairs(),
        scoring.forecast_next_week(spark, habit_dir).drop("week_start"),
    )
