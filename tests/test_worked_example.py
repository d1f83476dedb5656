"""Tests against hand-calculated results for a dataset of ten order lines."""

import math
from datetime import date

import pytest

from basketcast.models.training import ClassBalance
from basketcast.operators.calendars import PurchaseCalendar
from basketcast.operators.panels import Panel
from basketcast.plans import (
    evaluation,
    features,
    ingestion,
    monitoring,
    panels,
    profiles,
    scoring,
    serving,
)
from basketcast.sources.inputs import DataFolder
from tests.comparison import collect_sorted_tuples
from tests.folders import parse_timestamp, make_example_tables, write_folder

FIRST_WEEK = date(2024, 12, 16)
LAST_WEEK = date(2024, 12, 30)
TWO_BRAND_PRODUCTS = [
    (n, brand, "FIZZY", "SODA", "DAILY", "CAN", 0.5)
    for n, brand in ((10, "Brand"), (20, "Other"))
]


@pytest.mark.parametrize(
    ("keep_zero", "n_kept", "reasons"),
    [(False, 4, ["cancelled", "return"]), (True, 5, ["return"])],
)
def test_cleaning_accounts_for_every_line(
    spark, example_dir, tmp_path, keep_zero, n_kept, reasons
):
    assert (
        ingestion.clean_purchases(spark, example_dir, tmp_path, keep_zero).count()
        == n_kept
    )
    assert (
        sorted(
            row.reason
            for row in spark.read.parquet(f"{tmp_path}/rejected_lines").collect()
        )
        == reasons
    )


def test_weekly_aggregation_groups_sunday_with_preceding_monday(spark, example_dir):
    assert collect_sorted_tuples(panels.weekly_purchases(spark, example_dir)) == [
        (1, 10, FIRST_WEEK, 5.0, 1),
        (1, 20, LAST_WEEK, 4.0, 1),
        (2, 10, LAST_WEEK, 1.0, 1),
    ]


def test_cancelled_line_adds_week_to_active_panel_but_not_dense_panel(
    spark, example_dir
):
    dense_df = panels.dense_panel(spark, example_dir)
    assert collect_sorted_tuples(dense_df.groupBy("week_start").count()) == [
        (FIRST_WEEK, 4),
        (LAST_WEEK, 4),
    ]
    active_df = panels.temporal_split(spark, example_dir)
    counts = collect_sorted_tuples(active_df.groupBy("split", "target").count())
    assert counts == [("test", 0, 4), ("test", 1, 2), ("train", 0, 5), ("train", 1, 1)]


def test_class_weights_correct_class_imbalance(spark, example_dir):
    panel = Panel.dense(PurchaseCalendar.of(DataFolder(spark, example_dir).purchases))
    balance = ClassBalance.of(panel)
    weights_df = (
        panel.rows()
        .select("target", balance.weight("balanced"), balance.weight("boost"))
        .distinct()
    )
    assert collect_sorted_tuples(weights_df) == [(0, 0.8, 1.0), (1, 4 / 3, 5 / 3)]


def test_offers_target_week_after_last_sale(spark, example_dir):
    offers_df = scoring.weekly_priority_list(spark, example_dir)
    assert collect_sorted_tuples(offers_df) == [
        (1, date(2025, 1, 6), 1, 10, "Brand | SODA DAILY | CAN 0.50L", 1.0)
    ]


def test_recall_by_purchase_is_lower_than_recall_by_pair(spark, example_dir):
    report_df = evaluation.backtest_batches(spark, example_dir)
    assert collect_sorted_tuples(
        report_df, "n_hits", "precision", "recall", "recall_pairs", "f1"
    ) == [(1, 0.5, 1 / 3, 0.5, 0.5)]


@pytest.mark.parametrize(("threshold", "drifted"), [(0.1, True), (0.5, False)])
def test_drift_requires_shift_strictly_above_threshold(
    spark, example_dir, threshold, drifted
):
    drift_df = monitoring.detect_drift(spark, example_dir, threshold)
    assert collect_sorted_tuples(drift_df, "scope", "delta", "drift") == [
        ("history", 0.0, False),
        ("latest_batch", 0.5, drifted),
    ]


def test_writes_all_training_rows_with_class_weights(spark, example_dir, tmp_path):
    assert collect_sorted_tuples(
        features.class_weights(spark, example_dir, tmp_path)
    ) == [(0, 5, 0.6, 1.0), (1, 1, 3.0, 5.0)]
    weighted_df = spark.read.parquet(f"{tmp_path}/weighted_rows")
    assert collect_sorted_tuples(weighted_df, "target", "balanced_weight") == [
        (0, 0.6)
    ] * 5 + [(1, 3.0)]


def test_backtest_metrics_when_one_of_two_purchased_pairs_is_predicted(
    spark, example_dir
):
    scores = collect_sorted_tuples(evaluation.walk_forward_backtest(spark, example_dir))
    assert scores == [
        (1, policy, 1, 2, 1, 1.0, 0.5, 2 / 3) for policy in ("frozen", "retrained")
    ]
    report_df = evaluation.backtest_own_predictions(spark, example_dir)
    assert collect_sorted_tuples(
        report_df, "n_hits", "precision", "recall", "recall_pairs", "f1"
    ) == [(1, 1.0, 1 / 3, 0.5, 2 / 3)]


def test_segment_performance_reports_confusion_matrix_per_brand(spark, tmp_path):
    sales = [
        (1, 10, "01-01"),
        (2, 20, "01-01"),
        (1, 10, "01-29"),
        (1, 20, "01-29"),
        (1, 10, "02-05"),
    ]
    purchases = [
        (customer_id, product_id, 1, parse_timestamp(f"2024-{day}"), 1.0)
        for customer_id, product_id, day in sales
    ]
    data_dir = write_folder(
        tmp_path,
        make_example_tables()
        | {"products": TWO_BRAND_PRODUCTS, "purchases": purchases},
    )
    brand_metrics_df = evaluation.segment_performance(spark, data_dir).where(
        "attribute = 'brand'"
    )
    assert collect_sorted_tuples(
        brand_metrics_df, "attribute_value", "tp", "fp", "fn", "tn"
    ) == [("Brand", 1, 0, 0, 1), ("Other", 0, 1, 1, 0)]


def test_drift_metrics_capture_quantity_and_brand_mix_shifts(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, make_example_tables() | {"products": TWO_BRAND_PRODUCTS}
    )
    quantity_drift = collect_sorted_tuples(
        monitoring.items_distribution_drift(spark, data_dir)
    )
    assert quantity_drift == [pytest.approx((1, 3, 3.0, math.sqrt(14 / 3), 2.0, 1 / 3))]
    distances = dict(
        collect_sorted_tuples(
            monitoring.category_mix_drift(spark, data_dir), "attribute", "distance"
        )
    )
    assert distances == pytest.approx(
        {"brand": 3 / 4 - 2 / 3, "category": 0, "customer_type": 0, "package": 0}
    )


def test_kernel_density_of_two_values_at_first_grid_point(spark, example_dir):
    bandwidth = 1.01 / math.sqrt(2) * 2**-0.2
    expected_density = (1 + math.exp(-((1.01 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    first_point_df = profiles.density_curves(spark, example_dir).where("point_no = 1")
    assert collect_sorted_tuples(first_point_df) == [
        ("product_activity", 1, pytest.approx(1.01), pytest.approx(expected_density))
    ]


def test_requests_target_next_week_and_are_deduplicated(spark, tmp_path):
    predict_requests = [
        (1, "predict_single", "1", "10"),
        (2, "predict_single", "2", "20"),
        (3, "predict_single", "3", "30"),
    ]
    request_log = [
        (request_id, parse_timestamp("2024-12-24"), *fields, None)
        for request_id, *fields in [*predict_requests, (4, "current_week", None, None)]
        * 2
    ]
    data_dir = write_folder(
        tmp_path, make_example_tables() | {"service_requests": request_log}
    )
    assert collect_sorted_tuples(serving.current_week_requests(spark, data_dir)) == [
        (4, LAST_WEEK, date(2025, 1, 5))
    ]
    assert collect_sorted_tuples(serving.request_conversion(spark, data_dir)) == [
        (LAST_WEEK, 0, 2, 1, 0.5),
        (LAST_WEEK, 1, 1, 1, 1.0),
    ]
