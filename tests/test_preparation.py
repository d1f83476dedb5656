"""Test feature preprocessing against NumPy and check the resulting feature vectors."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from basketcast.models import categories
from basketcast.models.categories import CategoryCounts
from basketcast.models.date_features import DateFeatures
from basketcast.models.numeric import (
    NUMERIC_IMPUTE_STRATEGIES,
    SCALERS,
    summarise_numbers,
)
from basketcast.models.preparation import (
    FeaturePreprocessor,
    TrainingProfile,
    read_vectors,
)
from basketcast.operators.panels import Panel
from basketcast.plans import features
from basketcast.runtime import create_small_df
from basketcast.sources.inputs import DataFolder
from basketcast.sources.schemas import PANEL_KEY
from tests.comparison import collect_sorted_tuples


def test_imputers_and_scalers_match_numpy_on_weighted_values(spark):
    rng = random.Random(11)

    def make_weighted_values(offset):
        non_null = [
            (offset + rng.randrange(8) ** 2, rng.randint(1, 4))
            for _ in range(rng.randint(1, 6))
        ]
        return non_null + [(None, rng.randint(1, 12))] * rng.randint(0, 1)

    columns = {f"feature {n}": make_weighted_values(1e9 * (n % 2)) for n in range(200)}
    records = [
        {"feature": name, "value": v, "weight": w}
        for name, weighted_values in columns.items()
        for v, w in weighted_values
    ]
    summaries = summarise_numbers(
        create_small_df(spark, records, "feature string, value double, weight bigint")
    )
    for name, weighted_values in columns.items():
        values = np.array(
            [value for value, weight in weighted_values for _ in range(weight)],
            dtype=float,
        )
        for strategy, fill_value in zip(
            NUMERIC_IMPUTE_STRATEGIES, (np.nanmedian(values), np.nanmean(values))
        ):
            imputed = np.nan_to_num(values, nan=fill_value)
            q1, median, q3 = np.quantile(imputed, [0.25, 0.5, 0.75])
            expected_params = (
                (imputed.mean(), imputed.std()),
                (imputed.min(), np.ptp(imputed)),
                (median, q3 - q1),
            )
            for scaler, (centre, spread) in zip(SCALERS, expected_params):
                actual = summaries[name].scaling(strategy, scaler)
                assert (actual.fill, actual.centre, actual.spread) == pytest.approx(
                    (fill_value, centre, spread or 1), abs=1e-5
                )


def test_category_at_min_frequency_keeps_its_own_index(spark):
    weights = {"b": 44, "a": 44, "exact": 7, "rare": 3, "rarer": 1, None: 1}
    records = [
        {"feature": "kind", "value": value, "weight": weight}
        for value, weight in weights.items()
    ]
    counts = CategoryCounts(
        create_small_df(spark, records, "feature string, value string, weight bigint"),
        ["kind"],
    )
    df = create_small_df(
        spark, [{"kind": value} for value in (*weights, "unseen")], "kind string"
    )

    def encode_categories(strategy):
        return dict(
            counts.vocabulary(strategy, min_frequency=0.07).encode(df).collect()
        )

    expected = {"a": 0, "b": 1, "exact": 2, "rare": 3, "rarer": 3, "unseen": None}
    assert encode_categories("most_frequent") == expected | {None: 0}
    assert encode_categories("constant") == expected | {None: 3}


def test_profile_from_factorised_panel_matches_profile_from_rows(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    train = Panel.active(data.purchases, data.products).split("train")
    from_panel = TrainingProfile.of_panel(train, data.dimensions).fit()
    from_rows = TrainingProfile.of_rows(
        train.rows(data.dimensions).withColumn("items", col("target"))
    ).fit()
    assert (from_rows.blocks, from_rows.vocabulary.fills) == (
        from_panel.blocks,
        from_panel.vocabulary.fills,
    )
    for name, scaling in from_panel.scalings.items():
        assert vars(from_rows.scalings[name]) == pytest.approx(vars(scaling))


def test_date_features_round_trip_as_pipeline_stage(spark, tmp_path):
    PipelineModel([DateFeatures("day")]).save(str(tmp_path / "stages"))
    df = create_small_df(spark, [{"day": "2024-12-31"}, {}], "day date")
    transformed_df = (
        PipelineModel.load(str(tmp_path / "stages")).transform(df).drop("day")
    )
    assert collect_sorted_tuples(transformed_df) == [
        (None,) * 6,
        (1, 12, 2024, 1, 2025, date(2024, 12, 30)),
    ]


def test_features_are_selected_by_type_unless_excluded(spark):
    schema = "customer_id bigint, zone string, rating float, opened date, target int, items double"
    df = create_small_df(spark, [{}], schema)
    profile = TrainingProfile.of_rows(df, exclude=["customer_id"])
    assert (profile.numeric_features, profile.categorical_features) == (
        ["rating"],
        ["zone"],
    )


@pytest.mark.parametrize("inline_values", [categories.INLINE_VALUES, 0])
def test_stored_vectors_match_job_output_and_reloaded_preprocessor(
    spark, awkward_dir, tmp_path, monkeypatch, inline_values
):
    monkeypatch.setattr(categories, "INLINE_VALUES", inline_values)
    matrix_df = features.feature_matrix(spark, awkward_dir, tmp_path)
    stored_df = read_vectors(spark, f"{tmp_path}/feature_matrix")
    vectors = {
        tuple(row[:3]): list(row.features.toArray()) for row in stored_df.collect()
    }
    assert len(vectors) == matrix_df.count()
    for row in matrix_df.collect():
        one_hot_indices = {
            row[name] for name in matrix_df.columns if name.startswith("hot_")
        }
        assert vectors[row[:3]] == [
            *row[5:17],
            *(float(index in one_hot_indices) for index in range(12, row.width)),
        ]

    preprocessor = FeaturePreprocessor.load(
        spark, f"{tmp_path}/feature_matrix/_preparation"
    )
    recomputed_df = preprocessor.transform(
        DataFolder(spark, awkward_dir).dimensions.enrich(stored_df.select(*PANEL_KEY))
    )
    assert {
        row[:3]: list(row[3].toArray())
        for row in collect_sorted_tuples(recomputed_df, *PANEL_KEY, "features")
    } == vectors


def test_vectors_round_trip_without_array_columns(spark, tmp_path):
    df = create_small_df(
        spark,
        [{"x": 1.0, "kind": "a"}, {"x": 3.0, "kind": "b"}],
        "x double, kind string",
    )
    preprocessor = TrainingProfile.of_rows(df).fit()
    df = df.union(
        create_small_df(spark, [{"x": 5.0, "kind": "unseen"}], "x double, kind string")
    )
    stored_rows = (
        preprocessor.write_vectors(preprocessor.encode(df), ["x"], str(tmp_path))
        .orderBy("x")
        .collect()
    )
    assert "array" not in spark.read.parquet(str(tmp_path)).schema.simpleString()
    assert [row.features.toArray().tolist() for row in stored_rows] == [
        [-1, 1, 0],
        [1, 0, 1],
        [3, 0, 0],
    ]
