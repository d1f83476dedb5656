import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketcast.llm.boosting import BoostingConfig
from basketcast.llm.quality import assess_quality, drop_low_quality, fit_quality_model
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.tables import read_table
from basketcast.llm.text_statistics import text_counts
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "a a a ", "A\n", "é", "\n", "\r", "#", "a\n"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_text_counts_match_reference(texts):
    counts = text_counts(RaggedArray.from_texts(pa.array(texts)))
    assert list(zip(*(counts[name].tolist() for name in COUNT_COLUMNS))) == [
        reference_counts(text) for text in texts
    ]


def test_monotonicity_is_enforced_only_for_constrained_features():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    non_monotonic = np.sin(12 * features[:, :2]) + 3 * features[:, :2]
    log_odds = (
        non_monotonic[:, 0] - non_monotonic[:, 1] + 2 - 8 * abs(features[:, 2] - 0.5)
    )
    forest = BoostingConfig().fit(
        features,
        (rng.logistic(size=4000) < log_odds).astype(float),
        np.array([1, -1, 0]),
    )

    def compute_deltas(feature):
        grid = np.repeat(features[:50, None], 101, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 101)
        return np.diff(forest.probability(grid.reshape(-1, 3)).reshape(50, 101))

    assert compute_deltas(0).min() >= -1e-12 < 0.01 < compute_deltas(0).max()
    assert compute_deltas(1).max() <= 1e-12 > -0.01 > compute_deltas(1).min()
    assert compute_deltas(2).min() < -0.01 < 0.01 < compute_deltas(2).max()

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            node = (
                forest.left[node]
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right[node]
            )
        return forest.value[node]

    scores = np.array(
        [
            forest.base + sum(get_leaf_value(row, root) for root in forest.roots)
            for row in features[:50]
        ]
    )
    np.testing.assert_allclose(
        forest.probability(features[:50]), 1 / (1 + np.exp(-scores))
    )


def test_model_trained_on_capped_sample_classifies_held_out_documents(
    spark, larger_sample_dir
):
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = fit_quality_model(docs, labels.where(~is_held_out), max_train_rows=250)
    predictions_df = (
        assess_quality(docs, model).where("NOT base_failed").select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(
            predictions_df.join(labels.where(is_held_out), "doc_id"), "quality", "kept"
        )
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(4 * confusion_matrix[0, True], 4)


def test_edge_case_rows_are_filtered_by_base_rules_only_without_labels(spark):
    rng = random.Random(7)
    unique_words = [f"w{n}" for n in range(85)]
    repeated_30_pct = " ".join(unique_words + unique_words[:15])
    repeated_32_pct = " ".join(unique_words[:84] + unique_words[:16])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 19),
        repeated_32_pct,
        generate_text(rng, 20),
        repeated_30_pct,
        *[generate_text(rng, 100_000)] * 2,
    ]
    ids = [*range(len(texts) - 3), None, 99, 99]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    model = fit_quality_model(
        docs,
        spark.createDataFrame([(None, 0), (1, None)], "doc_id bigint, quality int"),
    )
    failure_flags = [True] * (len(texts) - 4) + [False] * 4
    expected = [
        (doc_id, *reference_counts(text), failed, not failed, 0.5)
        for doc_id, text, failed in zip(ids, texts, failure_flags)
    ]
    assert Counter(collect_sorted_tuples(assess_quality(docs, model))) == Counter(
        expected
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (len(texts) - 4,),
        (99,),
        (99,),
    ]
