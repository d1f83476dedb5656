"""Tests for sampling guarantees and the error bounds of approximate aggregates."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketcast.operators import sampling
from basketcast.plans import features, panels, panels_sql, profiles
from basketcast.plans import shared_sql as sql
from basketcast.sources.schemas import PAIR_KEY
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.folders import make_edge_case_tables, write_folder


@pytest.mark.parametrize("size", [0, 1, 333, 999, 1000, 5000])
def test_exact_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, monkeypatch, size
):
    monkeypatch.setattr(sampling, "RANKED_ROWS", 4)
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    df = spark.range(1000)
    keys_in_hash_order = [
        key
        for _, key in collect_sorted_tuples(
            df.select(sampling.sampling_hash(["id"], "draw"), "id")
        )
    ]
    sample_df = sampling.draw_exactly(df.repartition(7), ["id"], size)
    assert [key for (key,) in collect_sorted_tuples(sample_df)] == sorted(
        keys_in_hash_order[:size]
    )


def test_sample_size_is_exact_when_all_keys_are_equal(spark, monkeypatch):
    monkeypatch.setattr(sampling, "RANKED_ROWS", 4)
    assert (
        sampling.draw_exactly(
            spark.range(50).selectExpr("id div 50 AS key"), ["key"], 20
        ).count()
        == 20
    )


@pytest.mark.parametrize("ring_rows", [20, 1000])
def test_permuted_column_preserves_values_and_breaks_correlation(
    spark, monkeypatch, ring_rows
):
    monkeypatch.setattr(sampling, "RING_ROWS", ring_rows)
    df = spark.range(400).withColumn("value", col("id"))
    original, permuted = np.array(
        collect_sorted_tuples(
            sampling.with_permuted_columns(df, ["id"], ["value"], 400),
            "value",
            "donor.value",
        )
    ).T
    assert list(original) == sorted(permuted) == list(range(400))
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.2


def test_sample_exact_returns_requested_sizes_and_preserves_positive_rate(
    spark, sample_dir
):
    panel_pdf = run_sql(panels_sql.SPLIT_PANEL, sample_dir).to_pandas()
    train_pdf = panel_pdf[panel_pdf.split == "train"]
    assert panels.sample_exact(spark, sample_dir).count() == len(train_pdf) + 5
    sample_pdf = (
        panels.sample_exact(spark, sample_dir, n_train=25_000)
        .toArrow()
        .to_pandas()
        .drop_duplicates()
    )
    assert len(sample_pdf[sample_pdf.draw == "display"].merge(panel_pdf)) == 5
    train_sample_pdf = sample_pdf[sample_pdf.draw == "train"].merge(train_pdf)
    expected_positives = 25_000 * train_pdf.target.mean()
    assert len(train_sample_pdf) == 25_000
    assert abs(train_sample_pdf.target.sum() - expected_positives) < 5 * math.sqrt(
        expected_positives
    )


def test_sample_fraction_is_exact_per_split_and_uniform_across_weeks(spark, sample_dir):
    panel_pdf = run_sql(
        f"WITH {sql.build_dense_panel_ctes()} SELECT * EXCLUDE (version) FROM dense",
        sample_dir,
    ).to_pandas()
    sample_pdf = panels.sample_fraction(spark, sample_dir).toArrow().to_pandas()
    split_sizes = panel_pdf.split.value_counts()
    assert len(sample_pdf.drop_duplicates().merge(panel_pdf)) == len(sample_pdf)
    expected = {
        "train": split_sizes["train"] * 8 // 10,
        "valid": split_sizes["valid"] * 6 // 10,
    }
    assert sample_pdf.split.value_counts().to_dict() == expected
    weekly_counts = sample_pdf[sample_pdf.split == "train"].week_start.value_counts()
    assert (
        abs(weekly_counts - weekly_counts.mean()) < 5 * math.sqrt(weekly_counts.mean())
    ).all()


@pytest.mark.parametrize("job", [panels.sample_exact, panels.sample_fraction])
def test_sampling_is_independent_of_input_order(spark, awkward_dir, tmp_path, job):
    reversed_dir = write_folder(
        tmp_path, {name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    assert_same_rows(job(spark, awkward_dir), job(spark, reversed_dir))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(request, spark, folder):
    folder = request.getfixturevalue(folder)
    query = f"WITH {sql.ACTIVE_PANEL}, {sql.DIMENSIONS} FROM active {sql.ATTRIBUTE_JOINS} WHERE split = 'train'"
    train_pdf = run_sql(query, folder).to_pandas()
    estimates = features.approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 18
    for feature, percentile, n_values, estimate in estimates:
        values = train_pdf[feature][np.isfinite(train_pdf[feature])]
        assert (n_values, estimate is None) == (len(values), values.empty)
        if n_values:
            assert 100 * (values < estimate).mean() <= percentile + 1
            assert 100 * (values <= estimate).mean() >= percentile - 1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_weekly_reach_is_within_five_percent(request, spark, folder):
    folder = request.getfixturevalue(folder)
    query = f"WITH {sql.BATCHES} SELECT *, {sql.WEEK_START} AS week FROM transactions WHERE {sql.IS_SALE}"
    sales_pdf = run_sql(query, folder).to_pandas()
    reach = profiles.approx_weekly_reach(spark, folder).collect()
    assert {
        row.week_start: row.n_lines for row in reach
    } == sales_pdf.week.value_counts().to_dict()
    for week, _, *estimates in reach:
        periods = (sales_pdf[sales_pdf.week == week], sales_pdf[sales_pdf.week <= week])
        exact_counts = [
            len(period_pdf.drop_duplicates(keys))
            for period_pdf in periods
            for keys in (["customer_id"], PAIR_KEY)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
