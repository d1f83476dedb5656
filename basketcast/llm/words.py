"""Vectorised 64-bit hashing of words and word n-grams over batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from basketcast.llm.memory import release_unused
from basketcast.llm.ragged import RaggedArray, concat_ranges, row_value_counts
from basketcast.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Keep batches small enough for their arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[RaggedArray], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF over a text column. ``batch_fn`` receives whole texts as UTF-8 bytes, with nulls as empty."""

    def process_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                batch_fn(batch)
                for batch in RaggedArray.from_texts(texts).batches(batch_bytes)
            ]
        )
        release_unused()
        return results

    ship_package(spark)
    return arrow_udf(process_texts, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_case(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return texts.with_values(
        texts.values + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    )


def word_spans(
    texts: RaggedArray, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of each text's words in ``texts.values``."""
    in_word = ~is_delimiter(texts.values)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
    )


def word_hashes(
    texts: RaggedArray, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space
) -> RaggedArray:
    starts, ends = word_spans(texts, is_delimiter)
    return starts.with_values(span_hashes(texts.values, starts.values, ends))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    chunks = sliding_uint64(data, "<u8")
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(mix64(tail_chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes)


def sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the uint64 starting at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` words within each text, in order."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[shift : shift + n_windows]
    counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray.from_lengths(
        mix64(hashes[concat_ranges(words.offsets[:-1], counts)]), counts
    )


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each lowercased text.

    A text with at least one word but fewer than ``width`` is padded to a single shingle.
    """
    words = word_hashes(lower_case(texts))
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    return row_value_counts(window_hashes(words.padded(pad_lengths), width))[0]
