"""Detect benchmark items at any position in training documents, including edited or truncated copies.

Item-sized windows slide over each document one word at a time. A window is a candidate if its SimHash fingerprint
is within a Hamming radius of an item's, and candidates are verified by exact weighted shingle similarity. Window
sizes are rounded down by less than 20% so that a few sizes cover all items; each item is then indexed by all of its
windows of that size. The corpus is scanned in place, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from basketcast.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from basketcast.llm.simhash import HammingIndex, CumulativeVotes, sliding_fingerprints
from basketcast.llm.tables import MaterialisedTable, nest_rows
from basketcast.llm.words import make_text_udf, window_hashes, word_hashes
from basketcast.runtime import materialise

MAX_WEIGHT = 8
# Larger benchmarks are searched in multiple passes, each broadcasting one shard of about this size.
SHARD_BYTES = 16 << 20
CHUNK_WORDS = 65_536
# Longer items are indexed by all of their windows of this size.
MAX_WINDOW_WORDS = 4096

_MATCH_ARROW_TYPE = pa.struct(
    {"similarity": pa.float64(), "item_id": pa.int64(), "first_word": pa.int64()}
)
_MATCHES_SCHEMA = "array<struct<similarity double, item_id bigint, first_word bigint>>"
_IS_DELIMITER = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item.

    ``radius`` is the maximum Hamming distance between 64-bit fingerprints. ``threshold`` is the minimum weighted
    Jaccard similarity of the shingles. Items with fewer than ``min_item_words`` words are skipped because they can
    match by chance.

    A truncated item has a distant fingerprint even when its shingles are similar. Windows covering ``quote_share`` of
    the item's length are therefore indexed too, so every verbatim quote of that length becomes a candidate.
    """

    radius: int = 7
    threshold: float = 0.5
    shingle_words: int = 3
    min_item_words: int = 5
    quote_share: float = 2 / 3

    def window_sizes(self, n_words: int) -> tuple[int, int]:
        """Return the window sizes for full and partial matches of an item."""
        n_quoted = min(
            max(math.ceil(n_words * self.quote_share), self.min_item_words, 1), n_words
        )
        return _window_size(n_words), _window_size(n_quoted)


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count ``n_items`` and the best match, if any, per row.

    The best match consists of ``similarity``, ``item_id`` (the largest on ties) and the zero-based ``first_word``.
    Matching ignores case, whitespace and punctuation. Null or empty texts on either side never match, and an empty
    benchmark yields no matches. Rows are evaluated independently, even with null or duplicate IDs. Duplicate items
    are counted once.
    """
    matches = col("matches")
    n_items = array_size(array_distinct(matches.item_id)).cast("bigint")
    result_df = _with_matches(
        docs_df.select("doc_id", "text"), benchmark, config
    ).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        array_max(matches).alias("best"),
    )
    return result_df.select("doc_id", "contaminated", "n_items", "best.*")


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    matches_df = _with_matches(nest_rows(docs_df), benchmark, config, text="row.text")
    return matches_df.where(array_size("matches") == 0).select("row.*")


def normalized_word_hashes(texts: RaggedArray) -> RaggedArray:
    """Lowercase the texts and hash each alphanumeric token."""
    strings = pc.utf8_lower(texts.to_binaries().view(pa.large_string()))
    strings = pc.replace_substring_regex(strings, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return word_hashes(RaggedArray.from_texts(strings), _IS_DELIMITER.take)


@dataclass(frozen=True)
class WordWeights:
    """IDF word weights: 1 + log2(total items / items containing the word), floored and capped at ``MAX_WEIGHT``.

    This downweights stop words and template boilerplate. Only words below the maximum weight are stored, so the
    table has fewer entries than 128 times the average item length, regardless of benchmark size.
    """

    common: pd.Index
    weights: np.ndarray

    @classmethod
    def of(cls, items: MaterialisedTable) -> WordWeights:
        doc_freq_df = (
            items.rows.select(explode(array_distinct("words")).alias("word"))
            .groupBy("word")
            .count()
        )
        weight = (1 + floor(log2(items.n_rows / col("count")))).alias("weight")
        common_words = (
            doc_freq_df.select("word", weight)
            .where(col("weight") < MAX_WEIGHT)
            .toArrow()
        )
        return cls(
            pd.Index(common_words["word"].to_numpy()),
            np.append(common_words["weight"].to_numpy(), MAX_WEIGHT),
        )

    def __call__(self, words: np.ndarray) -> np.ndarray:
        """Return the weight of each word. Padding (hash 0) has zero weight."""
        return self.weights[self.common.get_indexer(words.view(np.int64))] * (
            words != 0
        )


@dataclass(frozen=True)
class _WindowIndex:
    """Fingerprint index for item windows of one size, with each window's item index and start offset in words."""

    index: HammingIndex
    items: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class _BenchmarkMatcher:
    item_ids: list[int | None]
    items: RaggedArray
    weigh: WordWeights
    matching: MatchConfig

    def matches(self, texts: RaggedArray) -> pa.ListArray:
        """Return the best-matching window for every item found in each text."""
        docs = normalized_word_hashes(texts)
        best: list[dict[int, dict]] = [{} for _ in range(len(docs))]
        for doc, item, starts in self._candidates(docs):
            similarity, first_word = self._verify(self.items[item], docs[doc], starts)
            if similarity >= self.matching.threshold and similarity > best[doc].get(
                item, {}
            ).get("similarity", 0):
                best[doc][item] = {
                    "similarity": similarity,
                    "item_id": self.item_ids[item],
                    "first_word": first_word,
                }
        return pa.array(
            [list(doc_matches.values()) for doc_matches in best],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    @cached_property
    def _windows(self) -> dict[int, _WindowIndex]:
        sizes = np.array(
            [
                self.matching.window_sizes(n_words)
                for n_words in self.items.lengths.tolist()
            ]
        )
        windows = {}
        for size in np.unique(sizes).tolist():
            items = np.flatnonzero((sizes == size).any(axis=1))
            fingerprints = [
                CumulativeVotes(words, self.weigh(words)).fingerprints(size)
                for words in self.items.take(items)
            ]
            counts = self.items.lengths[items] - size + 1
            index = HammingIndex(np.concatenate(fingerprints), self.matching.radius)
            windows[size] = _WindowIndex(
                index,
                np.repeat(items, counts),
                concat_ranges(np.zeros_like(items), counts),
            )
        return windows

    def _candidates(self, docs: RaggedArray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (document index, item index, candidate start offsets) for fingerprints within the Hamming radius.

        Documents shorter than a window are padded so that they are compared in full.
        """
        max_window_size = max(self._windows, default=0)
        docs = docs.padded(np.clip(max_window_size - docs.lengths, 0, docs.lengths))
        weights = self.weigh(docs.values)
        for chunk_start in range(0, len(docs.values), CHUNK_WORDS):
            chunk = slice(chunk_start, chunk_start + CHUNK_WORDS + max_window_size)
            fingerprints = sliding_fingerprints(
                docs.values[chunk], weights[chunk], self._windows
            )
            item_starts = defaultdict(list)
            for size, windows in self._windows.items():
                positions, hits = windows.index.search(fingerprints[size][:CHUNK_WORDS])
                if not len(hits):
                    continue
                doc_indices = docs.owners[chunk_start + positions]
                starts = chunk_start + positions - docs.offsets[doc_indices]
                in_bounds = starts + size <= docs.lengths[doc_indices]
                pair_keys = np.where(
                    in_bounds, doc_indices * len(self.items) + windows.items[hits], -1
                )
                for pair_key in np.unique(pair_keys[pair_keys >= 0]).tolist():
                    pair_mask = pair_keys == pair_key
                    item_starts[pair_key].append(
                        np.unique(starts[pair_mask] - windows.starts[hits[pair_mask]])
                    )
            for pair_key, start_arrays in item_starts.items():
                yield *divmod(pair_key, len(self.items)), np.unique(
                    np.concatenate(start_arrays)
                )

    def _verify(
        self, item: np.ndarray, doc: np.ndarray, starts: np.ndarray
    ) -> tuple[float, int]:
        """Return the best weighted Jaccard similarity among item-length windows at ``starts``, and its word offset.

        The weight of a window's shingles that occur in the item gives an upper bound on its similarity, so most
        windows are pruned without an exact comparison.
        """
        offset = min(max(starts[0], 0), len(doc) - 1)
        item_shingles, item_weights = self._shingles(item)
        shingles, weights = self._shingles(doc[offset : starts[-1] + len(item)])
        window_starts, window_ends = (
            np.clip(bound - offset, 0, len(shingles))
            for bound in (starts, starts + len(item_shingles))
        )
        cum_weights = lengths_to_offsets(weights)
        cum_matched = lengths_to_offsets(weights * np.isin(shingles, item_shingles))
        total_weights = (
            item_weights.sum() + cum_weights[window_ends] - cum_weights[window_starts]
        )
        max_overlap = np.minimum(
            cum_matched[window_ends] - cum_matched[window_starts], item_weights.sum()
        )
        upper_bounds = max_overlap / (total_weights - max_overlap)
        best = 0.0, 0
        for window in np.argsort(-upper_bounds, kind="stable"):
            if (
                upper_bounds[window] < self.matching.threshold
                or upper_bounds[window] <= best[0]
            ):
                break
            span = slice(window_starts[window], window_ends[window])
            overlap = (
                _weighted_shingle_counts(item_shingles, item_weights)
                & _weighted_shingle_counts(shingles[span], weights[span])
            ).total()
            best = max(
                best,
                (
                    overlap / (total_weights[window] - overlap),
                    offset + window_starts[window],
                ),
            )
        return best

    def _shingles(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes in order and their weights, each the sum of the shingle's word weights."""
        width = min(self.matching.shingle_words, len(words))
        cum_weights = lengths_to_offsets(self.weigh(words))
        return (
            window_hashes(RaggedArray(words, np.array([0, len(words)])), width).values,
            cum_weights[width:] - cum_weights[:-width],
        )


def _weighted_shingle_counts(shingles: np.ndarray, weights: np.ndarray) -> Counter:
    counts: Counter = Counter()
    for shingle, weight in zip(shingles.tolist(), weights.tolist()):
        counts[shingle] += weight
    return counts


def _window_size(n_words: int) -> int:
    """Cap the length and round it down to its three most significant bits: ..., 14, 16, 20, 24, 28, 32, 40, ..."""
    n_words = min(n_words, MAX_WINDOW_WORDS)
    shift = max(n_words.bit_length() - 3, 0)
    return n_words >> shift << shift


def _with_matches(
    df: DataFrame, benchmark: DataFrame, config: MatchConfig, text: str = "text"
) -> DataFrame:
    spark = df.sparkSession
    hash_words_udf = make_text_udf(
        spark, lambda texts: normalized_word_hashes(texts).to_lists(), "array<bigint>"
    )
    items = benchmark.select(
        col("item_id").cast("bigint"),
        hash_words_udf(make_valid_utf8("text")).alias("words"),
    )
    items = MaterialisedTable.of(
        items.where(array_size("words") >= max(config.min_item_words, 1)).distinct()
    )
    weights = WordWeights.of(items)
    n_shards = math.ceil(items.n_bytes / SHARD_BYTES)
    df = df.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for shard_index in range(n_shards):
        shard = items.rows.where(
            pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard_index
        ).toArrow()
        words = RaggedArray.from_lists(shard["words"].combine_chunks())
        words = words.with_values(words.values.view(np.uint64))
        matcher = spark.sparkContext.broadcast(
            _BenchmarkMatcher(shard["item_id"].to_pylist(), words, weights, config)
        )
        df = df.withColumn(
            "matches", concat("matches", _matches_column(spark, matcher, text))
        )
        if shard_index + 1 < n_shards:
            df = materialise(df)
            matcher.unpersist()
    return df


def _matches_column(spark: SparkSession, search: Broadcast, text: str) -> Column:
    return make_text_udf(
        spark, lambda texts: search.value.matches(texts), _MATCHES_SCHEMA
    )(make_valid_utf8(text))
