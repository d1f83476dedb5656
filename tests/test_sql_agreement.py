"""Compare every job that has an exact result with its reference SQL query, row by row."""

from __future__ import annotations

import pytest

from basketcast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    panels,
    panels_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
)
from basketcast.streaming import jobs, jobs_sql
from tests.comparison import assert_same_rows, run_sql
from tests.parallel import run_cases_concurrently

JOB_TO_SQL = {
    ingestion.table_profile: ingestion_sql.COLUMN_PROFILES,
    ingestion.preview_purchases: ingestion_sql.FIRST_LINES,
    ingestion.clean_purchases: ingestion_sql.CLEAN_SALES,
    ingestion.append_batches: ingestion_sql.ALL_LINES,
    ingestion.enrich_latest_batch: ingestion_sql.ENRICHED_LATEST_BATCH,
    ingestion.read_submitted_pairs: ingestion_sql.SUBMITTED_PAIRS,
    ingestion.history_quality_checks: ingestion_sql.FAILED_HISTORY_CHECKS,
    ingestion.batch_quality_report: ingestion_sql.DELIVERY_QUALITY,
    ingestion.date_features: ingestion_sql.CALENDAR_PARTS,
    ingestion.product_labels: ingestion_sql.PRODUCT_NAMES,
    ingestion.distinct_keys: ingestion_sql.KEYS_BY_KIND,
    panels.weekly_purchases: panels_sql.WEEKLY_SALES,
    panels.weekly_purchases_iso: panels_sql.ISO_WEEKLY_ORDERS,
    panels.dense_panel: panels_sql.DENSE_PANEL,
    panels.active_panel: panels_sql.ACTIVE_PANEL,
    panels.next_week_candidates: panels_sql.NEXT_WEEK_CANDIDATES,
    panels.temporal_split: panels_sql.SPLIT_PANEL,
    panels.merge_weekly_purchases: panels_sql.MERGED_WEEKLY_SALES,
    panels.update_dense_panel: panels_sql.DENSE_PANEL_CHANGES,
    profiles.key_coverage: profiles_sql.ID_COVERAGE,
    profiles.weekly_positive_counts: profiles_sql.WEEKLY_POSITIVES,
    profiles.panel_null_counts: profiles_sql.PANEL_MISSING_VALUES,
    profiles.panel_summary: profiles_sql.PANEL_SIZES,
    profiles.split_distribution: profiles_sql.SPLIT_HISTOGRAM,
    profiles.basket_breadth: profiles_sql.WEEKLY_DISTINCT_PRODUCTS,
    profiles.product_activity: profiles_sql.SELLING_WEEKS,
    profiles.profile_histograms: profiles_sql.MEASURE_HISTOGRAMS,
    profiles.density_curves: profiles_sql.MEASURE_DENSITIES,
    profiles.customer_activity: profiles_sql.CUSTOMER_TOTALS,
    profiles.repurchase_period: profiles_sql.REPURCHASE_INTERVALS,
    features.impute_numeric: features_sql.IMPUTED_NUMERIC_ATTRIBUTES,
    features.impute_categorical: features_sql.IMPUTED_TEXT_ATTRIBUTES,
    features.scale_standard: features_sql.STANDARD_SCALED,
    features.scale_minmax: features_sql.MINMAX_SCALED,
    features.scale_robust: features_sql.ROBUST_SCALED,
    features.one_hot: features_sql.ONE_HOT_INDICES,
    features.one_hot_infrequent: features_sql.POOLED_ONE_HOT_INDICES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    scoring.weekly_priority_list: scoring_sql.PRIORITY_LIST,
    scoring.pair_rate_model: scoring_sql.PAIR_RATES,
    scoring.score_latest_batch: scoring_sql.LATEST_BATCH_PREDICTIONS,
    scoring.backfill_batch_predictions: scoring_sql.PREDICTION_FILE_COUNTS,
    scoring.forecast_next_week: scoring_sql.NEXT_WEEK_FORECAST,
    scoring.log_training_run: scoring_sql.RUN_RECORD,
    serving.predict_requests: serving_sql.PAIR_RESPONSES,
    serving.buyers_for_product: serving_sql.PRODUCT_BUYERS,
    serving.other_buyers: serving_sql.OTHER_BUYER_COUNTS,
    serving.recommend_requests: serving_sql.RECOMMENDATIONS,
    serving.current_week_requests: serving_sql.FORECAST_WEEKS,
    serving.request_conversion: serving_sql.CONVERSION_RATES,
    evaluation.classification_report: evaluation_sql.HELD_OUT_REPORT,
    evaluation.segment_performance: evaluation_sql.SEGMENT_ERRORS,
    evaluation.realised_purchases: evaluation_sql.REALISED_SALES,
    evaluation.backtest_batches: evaluation_sql.BATCH_SCORES,
    evaluation.backtest_own_predictions: evaluation_sql.OWN_BATCH_SCORES,
    evaluation.pair_outcomes: evaluation_sql.PAIR_OUTCOMES,
    evaluation.backtest_class_report: evaluation_sql.BATCH_CLASS_REPORTS,
    evaluation.walk_forward_backtest: evaluation_sql.WALK_FORWARD_SCORES,
    evaluation.priority_list_hit_rate: evaluation_sql.OFFER_HIT_RATES,
    monitoring.detect_drift: monitoring_sql.MEAN_DRIFT,
    monitoring.items_distribution_drift: monitoring_sql.QUANTITY_DRIFT,
    monitoring.category_mix_drift: monitoring_sql.CATEGORICAL_DRIFT,
    jobs.stream_ingest_batches: jobs_sql.ACCEPTED_LINES,
    jobs.stream_score_batches: jobs_sql.BATCH_PREDICTIONS,
    jobs.stream_weekly_purchases: jobs_sql.WEEKLY_TOTALS,
    jobs.stream_drift_monitor: jobs_sql.BATCH_DRIFT_CHECKS,
    jobs.stream_predict_requests: jobs_sql.SUCCESSFUL_RESPONSES,
    jobs.stream_backtest: jobs_sql.PAIR_SCORES,
    refresh.refresh_replay: refresh_sql.REPLAYED_DECISIONS,
}
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "extreme_dir", "empty_dir")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected jobs concurrently and collect their rows and physical plans."""
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name in DATA_DIR_FIXTURES
    }

    def run_job(job, folder):
        result_df = job(spark, data_dirs[folder])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    return run_cases_concurrently(request, test_job_agrees_with_its_sql, run_job)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_job_agrees_with_its_sql(request, outcomes, job, folder):
    rows, plan = outcomes[request.node.nodeid].result()
    assert_same_rows(rows, run_sql(JOB_TO_SQL[job], request.getfixturevalue(folder)))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
