"""Tests for the outputs that scoring and serving jobs write and the models they load."""

from datetime import date

from basketcast.models.pair_rate import PairRateModel
from basketcast.models.serving import get_other_buyers
from basketcast.models.store import ModelStore, RunLog
from basketcast.plans import scoring, serving
from basketcast.sources.schemas import PAIR_KEY
from tests.comparison import collect_sorted_tuples
from tests.folders import read_csv_pairs, make_example_tables, write_folder


def test_scoring_uses_saved_model_without_purchase_history(
    spark, example_dir, tmp_path
):
    scoring.pair_rate_model(spark, example_dir, tmp_path / "models")
    batches_only_dir = write_folder(
        tmp_path / "data",
        {"purchase_batches": make_example_tables()["purchase_batches"]},
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            scoring.score_latest_batch(
                spark, batches_only_dir, tmp_path / "models", tmp_path
            )
        ) == [(1, 1, 10)]
        assert read_csv_pairs(tmp_path / "predictions/pares_pred_batch_t1.csv") == [
            (1, 10)
        ]


def test_forecast_uses_latest_batch_number_and_separate_directory(
    spark, habit_dir, tmp_path
):
    forecast_df = scoring.forecast_next_week(spark, habit_dir, tmp_path)
    assert (
        read_csv_pairs(tmp_path / "forecasts/pares_pred_batch_t2.csv")
        == collect_sorted_tuples(forecast_df, *PAIR_KEY)
        != []
    )
    history_only_dir = write_folder(
        tmp_path / "data", {"purchases": make_example_tables()["purchases"]}
    )
    scoring.forecast_next_week(spark, history_only_dir, tmp_path)
    assert read_csv_pairs(tmp_path / "forecasts/pares_pred_batch_t0.csv") == [(1, 10)]
    assert not (tmp_path / "predictions").exists()


def test_priority_list_overwrites_only_its_week_partition(
    spark, example_dir, habit_dir, tmp_path
):
    def count_rows_by_week():
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/priority_lists")
            .groupBy("week_start")
            .count()
        )

    for data_dir in (habit_dir, example_dir, example_dir):
        scoring.weekly_priority_list(spark, data_dir, tmp_path, length=2)
    assert count_rows_by_week() == [(date(2024, 4, 22), 24), (date(2025, 1, 6), 1)]
    scoring.weekly_priority_list(
        spark,
        write_folder(tmp_path / "data", make_example_tables() | {"customers": []}),
        tmp_path,
    )
    assert count_rows_by_week() == [(date(2024, 4, 22), 24)]


def test_run_log_keeps_earlier_runs_and_deduplicates_retries(
    spark, example_dir, habit_dir, tmp_path
):
    for data_dir in (habit_dir, example_dir, example_dir):
        scoring.log_training_run(spark, data_dir, tmp_path)
    runs_df = RunLog(ModelStore(spark, str(tmp_path))).read()
    assert collect_sorted_tuples(runs_df.groupBy("run_name").count()) == [
        ("tree_run_20240417", 6),
        ("tree_run_20241231", 6),
    ]
    saved_model = PairRateModel.load(
        spark, runs_df.where("run_name = 'tree_run_20241231'").first().model_path
    )
    assert collect_sorted_tuples(saved_model.likely_pairs()) == [(1, 10, 1.0)]


def test_other_buyers_can_be_listed_from_stored_table(spark, sample_dir, tmp_path):
    responses_df = serving.other_buyers(spark, sample_dir, out_dir=tmp_path)
    buyers_df = spark.read.parquet(f"{tmp_path}/product_buyers")
    for condition in (
        "prediction = 1",
        "prediction = 0 AND n_buyers > 0",
        "customer_id IS NULL AND n_buyers > 0",
    ):
        response = responses_df.where(condition).first()
        assert (
            get_other_buyers(
                buyers_df, response.customer_id, response.product_id
            ).count()
            == response.n_other_buyers
        )


def test_recommendations_can_be_ordered_by_probability(spark, sample_dir):
    recommendations_df = serving.recommend_requests(
        spark, sample_dir, order="probability"
    ).where("rank <= 5")
    offers_df = scoring.weekly_priority_list(spark, sample_dir)
    ranked_pairs = set(
        collect_sorted_tuples(
            recommendations_df.join(offers_df, "customer_id", "left_semi"),
            *PAIR_KEY,
            "rank",
        )
    )
    assert ranked_pairs and ranked_pairs <= set(
        collect_sorted_tuples(offers_df, *PAIR_KEY, "rank")
    )
