"""Tests for training, saving and serving the production decision tree."""

from dataclasses import replace
from datetime import date
from threading import Event

import pytest

from basketcast.models.pair_rate import PairRateModel
from basketcast.models.production import ProductionFit
from basketcast.models.store import ModelStore, RunLog
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.plans import production, scoring, serving
from basketcast.plans import shared_sql as sql
from basketcast.sources.inputs import DataFolder
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.folders import read_csv_pairs

KIOSKS, CANS = range(1, 26, 2), range(101, 109, 2)


@pytest.fixture(
    scope="module", params=[False, True], ids=["pooled weeks", "calendar features"]
)
def trained(request, spark, habit_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("trained")
    return model_dir, production.train_production_tree(
        spark, habit_dir, model_dir, model_dir, calendar=request.param
    )


def test_training_writes_run_log_report_baseline_and_forecast(
    spark, habit_dir, trained
):
    model_dir, _ = trained
    store = ModelStore(spark, str(model_dir))
    release = store.current()
    query = f"WITH {sql.BATCHES} SELECT avg(items) FROM transactions WHERE isfinite(items) AND items > 0"
    mean = run_sql(query, habit_dir)
    assert (release.batch_no, release.baseline_mean) == (
        2,
        pytest.approx(mean[0][0].as_py()),
    )
    report_df = spark.read.parquet(f"{store.path_of(release.folder)}/validation/report")
    log_rows = collect_sorted_tuples(
        RunLog(store).read(), "run_name", "name", "metric_value", "param_value"
    )
    assert (
        "tree_run_20240501",
        "f1_score_val",
        report_df.where("label = 'weighted avg'").first().f1,
        None,
    ) in log_rows
    assert ("tree_run_20240501", "class_weight", None, "balanced") in log_rows
    forecast = read_csv_pairs(model_dir / "forecasts/pares_pred_batch_t2.csv")
    assert sum(
        customer in KIOSKS and product in CANS for customer, product in forecast
    ) > 0.8 * max(len(forecast), 48)


def test_cold_start_customer_gets_offers_based_on_customer_type(
    spark, habit_dir, trained
):
    model_dir, _ = trained
    offers = (
        production.learned_priority_list(spark, habit_dir, model_dir, model_dir)
        .orderBy("customer_id", "rank")
        .collect()
    )
    assert [(row.customer_id, row.rank) for row in offers] == [
        (c, rank) for c in range(1, 26) for rank in range(1, 6)
    ]
    assert offers == sorted(
        offers, key=lambda row: (row.customer_id, -row.probability, row.product_id)
    )
    assert {row.week_start for row in offers} == {date(2024, 5, 6)}
    assert next(row.product_id for row in offers if row.customer_id == 13) in CANS
    assert len(list((model_dir / "fitted").iterdir())) == 1


def test_scoring_and_serving_jobs_accept_saved_tree(spark, habit_dir, trained):
    model_dir, _ = trained
    buyer_counts_df = serving.other_buyers(spark, habit_dir, model_dir)
    responses = collect_sorted_tuples(
        buyer_counts_df, "product_id", "prediction", "n_buyers", "n_other_buyers"
    )
    predictions = [row[:2] for row in responses]
    assert [
        (product, n_buyers - n_others) for product, _, n_buyers, n_others in responses
    ] == predictions
    assert (
        collect_sorted_tuples(
            serving.predict_requests(spark, habit_dir, model_dir),
            "product_id",
            "prediction",
        )
        == predictions
    )
    assert (
        serving.buyers_for_product(spark, habit_dir, model_dir).count()
        == responses[1][2]
        < responses[0][2]
    )
    recommendations = serving.recommend_requests(spark, habit_dir, model_dir).collect()
    assert recommendations and all(row.product_id in CANS for row in recommendations)
    assert scoring.score_latest_batch(spark, habit_dir, model_dir).count() > 30


def test_loaded_model_scores_match_fitted_model(spark, habit_dir):
    rows = production.model_roundtrip(spark, habit_dir).collect()
    assert all(row.identical and 0 <= row.probability_after <= 1 for row in rows)
    assert len({row.probability_after for row in rows}) > 1


def test_inputs_are_read_during_model_save_and_batch_is_read_once(
    spark, habit_dir, tmp_path, monkeypatch
):
    batch_requested = Event()
    original_stage = ModelStore.stage
    get_latest_batch_no = DataFolder.latest_batch_no.fget

    def stage_after_batch_requested(*args):
        assert batch_requested.wait(30)
        return original_stage(*args)

    monkeypatch.setattr(ModelStore, "stage", stage_after_batch_requested)
    monkeypatch.setattr(
        DataFolder,
        "latest_batch_no",
        property(lambda data: batch_requested.set() or get_latest_batch_no(data)),
    )
    result_df = production.model_roundtrip(spark, habit_dir, tmp_path)
    release = ModelStore(spark, str(tmp_path)).current()
    assert release.batch_no == 2 and release.baseline_mean > 0
    assert not any("purchase_batches" in path for path in result_df.inputFiles())


def test_validation_without_calendar_features_sizes_partitions_for_narrow_rows(
    spark, habit_dir
):
    data = DataFolder(spark, habit_dir)
    fit = ProductionFit.of(data.transactions, data.dimensions)
    large_panel = replace(
        fit.panel, week_sizes=dict.fromkeys(fit.panel.week_sizes, 200_000)
    )
    assert (
        replace(fit, panel=large_panel).validation().rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_fully_grown_tree_matches_pair_rate_model_on_known_pairs(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    fit = ProductionFit.of(data.purchases, data.dimensions)
    pairs_df = fit.panel.pairs()
    pair_rate_model = PairRateModel.fit(PurchaseCalendar.of(data.purchases))
    assert_same_rows(fit.model.score(pairs_df), pair_rate_model.score(pairs_df))
    assert_same_rows(fit.model.forecast(fit.panel), pair_rate_model.forecast(fit.panel))


@pytest.mark.parametrize(
    "job",
    [
        production.train_production_tree,
        production.model_roundtrip,
        production.learned_priority_list,
    ],
)
def test_production_jobs_handle_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
