"""Operators that select a strategy by table size must return the same rows either way and mitigate key skew."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
    when,
)

from basketcast.models import categories
from basketcast.operators import joins, ordering
from basketcast.plans import (
    features,
    ingestion,
    monitoring,
    panels,
    profiles,
    scoring,
    serving,
)
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.parallel import run_cases_concurrently
from tests.test_sql_agreement import JOB_TO_SQL


@pytest.fixture(scope="module")
def by_large_methods(request, spark, awkward_dir):
    """Run the selected jobs with the large-table code paths forced on."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "INLINE_KEYS", 3)
        patch.setattr(ordering, "SINGLE_WINDOW_ROWS", 0)
        patch.setattr(categories, "INLINE_VALUES", 0)
        test = test_jobs_give_the_same_rows_by_their_large_methods
        return run_cases_concurrently(
            request, test, lambda job: job(session, awkward_dir).toArrow()
        )


@pytest.mark.parametrize(
    "job",
    [
        panels.dense_panel,
        panels.next_week_candidates,
        panels.update_dense_panel,
        ingestion.enrich_latest_batch,
        ingestion.history_quality_checks,
        profiles.product_activity,
        features.scale_robust,
        features.one_hot_infrequent,
        features.feature_matrix,
        scoring.pair_rate_model,
        scoring.weekly_priority_list,
        serving.other_buyers,
        serving.recommend_requests,
        monitoring.items_distribution_drift,
    ],
)
def test_jobs_give_the_same_rows_by_their_large_methods(
    request, by_large_methods, awkward_dir, job
):
    assert_same_rows(
        by_large_methods[request.node.nodeid].result(),
        run_sql(JOB_TO_SQL[job], awkward_dir),
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcast):
    skewed_df = spark.range(600_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 5000) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    mismatch_count = count_if(
        ~col("twice").eqNullSafe(when(col("key") < 4000, col("key") * 2))
    )
    hot_task_count = count_distinct(when(col("key") == 7, col("task")))
    n_rows, id_sum, n_mismatches, n_hot_tasks = joined_df.agg(
        count("*"), F.sum("id"), mismatch_count, hot_task_count
    ).first()
    assert (n_rows, id_sum, n_mismatches) == (600_000, sum(range(600_000)), 0)
    assert n_hot_tasks > 1


def test_exclusive_cumsum_accumulates_across_range_partitions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(ordering, "SINGLE_WINDOW_ROWS", 0)
    rng = random.Random(5)
    rows = sorted(
        (rng.choice("aaab"), position, rng.randrange(9)) for position in range(500)
    )
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        expected += [
            (*row, sum(weight for *_, weight in group_rows[:i]))
            for i, row in enumerate(group_rows)
        ]
    df = spark.createDataFrame(
        rows, "name string, position int, weight int"
    ).repartition(3)
    cumsum_df = ordering.with_exclusive_cumsum(
        df,
        "before",
        col("weight"),
        group_by=["name"],
        order_by=["position"],
        n_rows=500,
    )
    assert collect_sorted_tuples(cumsum_df) == expected


@pytest.mark.parametrize("job", [panels.dense_panel, panels.active_panel])
def test_panel_rows_are_never_shuffled(spark, sample_dir, no_broadcast, job):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate .*\[week_no", plan).start() < plan.index("Exchange")


@pytest.mark.parametrize("job", [panels.temporal_split, scoring.pair_rate_model])
def test_labels_are_joined_before_exploding_products(
    spark, sample_dir, no_broadcast, job
):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate .*\[product_id#\d+L\]", plan).start() < plan.index(
        "Exchange"
    )


def test_large_catalogue_cross_join_output_is_not_shuffled(
    spark, sample_dir, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "INLINE_KEYS", 3)
    plan = (
        panels.dense_panel(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("SortMergeJoin [_stripe") < plan.index("Exchange")


def test_feature_matrix_result_plan_has_no_explode(spark, example_dir):
    assert (
        "Generate"
        not in features.feature_matrix(spark, example_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "job", [panels.dense_panel, panels.active_panel, panels.next_week_candidates]
)
def test_small_input_fan_out_uses_multiple_partitions(spark, sample_dir, job):
    assert job(spark, sample_dir).select(spark_partition_id()).distinct().count() > 1


def test_salted_join_matches_hot_keys_of_narrower_type(spark, no_broadcast):
    skewed_df = spark.range(400, numPartitions=4).select(
        (col("id") % 2).cast("int").alias("key")
    )
    lookup_df = spark.range(2).select(col("id").alias("key"))
    assert joins.salted_join(skewed_df, lookup_df, ["key"], "inner").count() == 400
