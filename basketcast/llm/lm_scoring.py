"""Score document likelihood with prediction by partial matching (PPM) and a unigram baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    monotonically_increasing_id,
)

from basketcast.llm.key_tables import (
    HEAD_SUM_SCHEMA,
    HeadLookup,
    count_keys,
    sum_tail_values,
)
from basketcast.llm.ppm import ContextTrie, byte_ngrams
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.words import lower_case, struct_array, make_text_udf, word_hashes
from basketcast.runtime import materialise


@dataclass(frozen=True)
class LanguageModel:
    """Unpruned n-gram and token counts of an ASCII-lowercased training corpus, both stored as DataFrames.

    The baseline's tokens are a text's words, identified by a 64-bit hash, plus one end-of-text token.
    """

    trie: ContextTrie
    token_counts: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> LanguageModel:
        """Learn contexts of up to ``order`` bytes from all rows, including duplicates. Null text counts as empty."""
        counts = count_keys(
            docs, {"tokens": _tokenize, "grams": partial(_extract_ngrams, order=order)}
        )
        return cls(ContextTrie.of(counts["grams"], order), counts["tokens"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning ``doc_id`` and the following columns.

        - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (N, the training token count);
        - ``base_score``, the sum over tokens of log10((count + 1) / (N + distinct training tokens + 1));
        - ``score``, the log10 probability of the text's bytes and end-of-text marker under the trie;
        - ``bits_per_byte``, the score as a code length per byte, which is comparable across texts.

        Null text counts as empty, so only its end-of-text marker is scored. Rows are scored independently, even if
        their ids are null or duplicated. A model trained on an empty corpus gives all bytes equal probability.
        """
        spark, order = docs.sparkSession, self.trie.order
        n_train, n_vocab = self.token_counts.agg(
            _null_to_zero(F.sum("count")), count("*")
        ).first()
        token_values = self.token_counts.withColumn("value", log10(col("count") + 1))
        head_lookups = spark.sparkContext.broadcast(
            (HeadLookup.of(token_values), HeadLookup.of(self.trie.seen_grams()))
        )

        def sum_head_values(texts: RaggedArray) -> pa.StructArray:
            tokens, ngrams = head_lookups.value
            return struct_array(
                tokens=tokens.sums(_tokenize(texts)),
                grams=ngrams.sums(_extract_ngrams(texts, order)),
            )

        sums = make_text_udf(
            spark, sum_head_values, f"tokens {HEAD_SUM_SCHEMA}, grams {HEAD_SUM_SCHEMA}"
        )("text").alias("sums")
        # Materialise before assigning row ids, so that they stay the same each time the DataFrame is evaluated.
        df = materialise(docs.select("doc_id", sums).select("doc_id", "sums.*"))
        df = df.withColumn("row_no", monotonically_increasing_id())
        rare_tokens = sum_tail_values(
            df, "tokens", lambda _: token_values.select("key", "value")
        ).alias("rare_tokens")
        rare_ngrams = sum_tail_values(df, "grams", self.trie.log_probabilities).alias(
            "rare_grams"
        )

        n_tokens = col("tokens.n_keys")
        base_score = (
            col("tokens.total")
            + _null_to_zero("rare_tokens.total")
            - n_tokens * math.log10(n_train + n_vocab + 1)
        )
        score = col("grams.total") + _null_to_zero("rare_grams.total")
        joined = df.join(rare_tokens, "row_no", "left").join(
            rare_ngrams, "row_no", "left"
        )
        return joined.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (n_tokens - _null_to_zero("rare_tokens.n_missing")).alias("n_known"),
            lit(n_train).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10) / col("grams.n_keys")).alias("bits_per_byte"),
        )


def _tokenize(texts: RaggedArray) -> RaggedArray:
    return word_hashes(lower_case(texts)).padded(1)


def _extract_ngrams(texts: RaggedArray, order: int) -> RaggedArray:
    return byte_ngrams(lower_case(texts), order)


def _null_to_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))
