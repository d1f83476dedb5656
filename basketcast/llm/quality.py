"""Document quality filtering: two heuristic rules followed by gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, xxhash64

from basketcast.llm.boosting import BoostingConfig, TreeEnsemble
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.tables import MaterialisedTable
from basketcast.llm.text_statistics import FEATURES, feature_matrix, text_counts
from basketcast.llm.words import struct_array, make_text_udf
from basketcast.runtime import DEFAULT_SEED

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_TRAIN_ROWS = 50_000

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_ASSESSMENT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _REPORTED_COUNTS)
    + ", base_failed boolean, kept boolean, quality double"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = MAX_TRAIN_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = DEFAULT_SEED,
) -> TreeEnsemble:
    """Fit a model to ``labels.quality`` (1 is good) on a hash-based sample of at most ``max_train_rows`` documents.

    Features are computed in Spark, and only the bounded feature matrix is collected to the driver. Labels with a
    null id or quality are ignored, and multiple labels for a document are averaged. With no labels, the model
    scores every text 0.5.
    """
    sample_key = xxhash64("doc_id", lit(seed))
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("double")
    ).dropna()
    sample = MaterialisedTable.of(
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(sample_key)
        .limit(max_train_rows)
    )
    features_udf = make_text_udf(docs.sparkSession, _extract_features, "array<double>")
    train_df = sample.join_to(docs.select("doc_id", "text"), ["doc_id"], "inner")
    train_df = train_df.select(
        "doc_id", "label", features_udf("text").alias("features")
    ).distinct()
    train_table = (
        train_df.orderBy(sample_key, "features").limit(max_train_rows).toArrow()
    )
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotone_constraints = np.array(
        [feature.direction for feature in FEATURES.values()]
    )
    return boosting.fit(features, train_table["label"].to_numpy(), monotone_constraints)


def assess_quality(
    docs: DataFrame, model: TreeEnsemble, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and predicted probability ``quality``.

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by 8-grams that occur more than once.

    A text fails the base rules if it is null, has fewer than 20 words, or has more than 30% repeated words. Other
    texts are kept if they score at least ``min_quality``. Rows are scored independently, regardless of their ids.
    """
    assessments = docs.select(
        "doc_id", _assessment_column(docs, model, min_quality).alias("verdict")
    )
    return assessments.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_quality: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.where(_assessment_column(docs, model, min_quality)["kept"])


def _assessment_column(
    docs: DataFrame, model: TreeEnsemble, min_quality: float
) -> Column:
    def assess_batch(texts: RaggedArray) -> pa.StructArray:
        counts = text_counts(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        quality = model.probability(feature_matrix(counts))
        reported = {name: counts[name] for name in _REPORTED_COUNTS}
        return struct_array(
            **reported,
            base_failed=failed,
            kept=~failed & (quality >= min_quality),
            quality=quality,
        )

    return make_text_udf(docs.sparkSession, assess_batch, _ASSESSMENT_SCHEMA)("text")


def _extract_features(texts: RaggedArray) -> pa.ListArray:
    matrix = feature_matrix(text_counts(texts))
    return RaggedArray.from_lengths(
        matrix.ravel(), np.full(len(texts), len(FEATURES))
    ).to_lists()
