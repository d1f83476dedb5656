"""Count the words or byte n-grams of a corpus, and sum per-key values for each document.

The count tables grow with the corpus and cannot be broadcast. However, a bounded set of frequent keys (the head)
covers nearly all occurrences. The head is broadcast and summed map-side, so only the other keys (the tail) are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, length

from basketcast.llm.ragged import RaggedArray
from basketcast.llm.words import BATCH_BYTES, GOLDEN_RATIO_64, struct_array
from basketcast.operators.joins import salted_join
from basketcast.runtime import materialise
from basketcast.shipping import ship_package

HEAD_KEYS = 1_000_000
# Keys below this count are cheaper to join than to broadcast.
MIN_HEAD_COUNT = 8
SLOT_BITS = 21
# Bytes of text per batch for sort-based key counting.
COUNT_BATCH_BYTES = 4 << 20

HEAD_SUM_SCHEMA = "struct<n_keys bigint, total double, others array<bigint>>"

KeyExtractor = Callable[[RaggedArray], RaggedArray]


def count_keys(
    docs: DataFrame, extractors: Mapping[str, KeyExtractor]
) -> dict[str, DataFrame]:
    """Return a DataFrame of ``key`` and ``count`` for each extractor, scanning the texts only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, extract_keys in enumerate(extractors.values()):
                keys, counts = _counts(
                    RaggedArray.from_texts(batch["text"]), extract_keys
                )
                yield pa.record_batch(
                    [np.full(len(keys), kind, np.int8), keys, counts],
                    ["kind", "key", "count"],
                )

    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "kind tinyint, key bigint, count bigint"
    )
    counts = materialise(
        partial_counts.groupBy("kind", "key").agg(F.sum("count").alias("count"))
    )
    return {
        name: counts.where(col("kind") == kind).drop("kind")
        for kind, name in enumerate(extractors)
    }


@dataclass(frozen=True)
class HeadLookup:
    """An in-memory lookup table of at most ``HEAD_KEYS`` frequent keys, sorted by descending frequency."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> HeadLookup:
        """Build from ``key``, ``count`` and ``value`` rows. The count cutoff is the lowest power of two that fits."""
        frequent = table.where(col("count") >= MIN_HEAD_COUNT).withColumn(
            "digits", length(F.bin("count"))
        )
        sizes = dict(frequent.groupBy("digits").agg(count("*")).collect())
        bit_lengths = [
            cutoff
            for cutoff in sizes
            if sum(n for bits, n in sizes.items() if bits >= cutoff) <= HEAD_KEYS
        ]
        head = (
            frequent.where(col("digits").isin(bit_lengths))
            .select("key", "value", "count")
            .toArrow()
        )
        head = head.sort_by([("count", "descending")])
        return cls(head["key"].to_numpy().view(np.uint64), head["value"].to_numpy())

    def sums(self, keys: RaggedArray) -> pa.StructArray:
        """Return a ``HEAD_SUM_SCHEMA`` struct per row: the key count, the sum of head values, and the tail keys."""
        entries = self._slots.take(_hash_slots(keys.values), axis=0)
        values = entries[:, 1].view(np.float64)
        slot_misses = np.flatnonzero(entries[:, 0] != keys.values)
        indices = self._index.get_indexer(keys.values[slot_misses] * GOLDEN_RATIO_64)
        missing = slot_misses[indices < 0]
        values[slot_misses[indices >= 0]], values[missing] = (
            self.values[indices[indices >= 0]],
            0.0,
        )
        tail_keys = RaggedArray(
            keys.values[missing], np.searchsorted(missing, keys.offsets)
        )
        return struct_array(
            n_keys=keys.lengths, total=keys.totals(values), others=tail_keys.to_lists()
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table of each slot's most frequent key and its value. Empty slots hold a key that hashes elsewhere."""
        slots = np.zeros((1 << SLOT_BITS, 2), np.uint64)
        slots[0, 0] = 1
        occupied, first_indices = np.unique(_hash_slots(self.keys), return_index=True)
        slots[occupied] = np.column_stack(
            [self.keys[first_indices], self.values[first_indices].view(np.uint64)]
        )
        return slots

    @cached_property
    def _index(self) -> pd.Index:
        """Fallback index of all keys for the rare slot collisions. Keys are rehashed to avoid clustering in pandas."""
        return pd.Index(self.keys * GOLDEN_RATIO_64)


def sum_tail_values(
    df: DataFrame, head_sum_col: str, lookup_values: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """For each ``row_no`` with tail keys, return their ``total`` and the number without a value, ``n_missing``.

    ``lookup_values`` takes the distinct tail keys and returns a DataFrame of ``key`` and ``value``.
    """
    tail_keys = df.select("row_no", explode(col(head_sum_col)["others"]).alias("key"))
    joined = salted_join(
        tail_keys,
        lookup_values(tail_keys.select("key").distinct()).hint("merge"),
        ["key"],
    )
    return joined.groupBy("row_no").agg(
        F.sum("value").alias("total"), count_if(isnull("value")).alias("n_missing")
    )


def _counts(
    texts: RaggedArray, extractor: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Sorting is several times faster than a hash table at this size."""
    partial_counts = [
        np.unique(
            np.concatenate(
                [extractor(batch).values for batch in chunk.batches(BATCH_BYTES)]
            ),
            return_counts=True,
        )
        for chunk in texts.batches(COUNT_BATCH_BYTES)
    ]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys, group_starts = np.unique(keys[order], return_index=True)
    return keys.view(np.int64), np.add.reduceat(counts[order], group_starts)


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - SLOT_BITS)).view(np.int64)
