import pytest
from pyspark.sql.functions import col, when

from basketcast.llm import bloom
from basketcast.llm.tables import MaterialisedTable
from tests.comparison import collect_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 10)
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in bloom.split_by_bloom_filter(df, lookup_df, ["id"], 5000)
    )
    assert candidate_ids >= set(range(0, 50_000, 10))
    assert len(candidate_ids) < 5000 + 45_000 / 100
    assert unmatched_ids == set(range(50_000)) - candidate_ids


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("n_keys, max_keys", [(0, 100), (40, 100), (40, 10)])
def test_join_to_wide_matches_standard_join(
    spark, large_tables, monkeypatch, how, n_keys, max_keys
):
    monkeypatch.setattr(bloom, "MAX_KEYS", max_keys)
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    skewed_nullable_key = when(col("id") % 3 == 0, 7).when(
        col("id") % 10 != 1, col("id")
    )
    wide_df = spark.range(300).select(
        skewed_nullable_key.cast("int").alias("doc_id"),
        col("id").cast("string").alias("text"),
    )
    lookup_df = spark.range(n_keys).select(
        (7 * col("id")).alias("doc_id"), (col("id") % 2 == 0).alias("kept")
    )
    actual_df = MaterialisedTable.of(lookup_df).join_to_wide(wide_df, ["doc_id"], how)
    expected_df = wide_df.join(lookup_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
