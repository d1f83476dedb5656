"""Per-text counts and the ratio features derived from them for the quality model."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from basketcast.llm.ragged import RaggedArray, row_value_counts
from basketcast.llm.words import span_hashes, window_hashes, word_spans

REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3

_BYTE_CLASSES = {
    # Skip UTF-8 continuation bytes (0x80 to 0xBF) so that each code point is counted once.
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!",
    "n_full_stops": b".",
}


class RatioFeature(NamedTuple):
    """The ratio ``count / per``.

    ``direction`` is its monotone constraint on quality: -1 for decreasing, +1 for increasing, 0 for unconstrained.
    """

    count: str
    per: str
    direction: int


FEATURES = {
    "symbol_share": RatioFeature("n_symbols", "word_chars", -1),
    "capital_share": RatioFeature("n_capitals", "word_chars", -1),
    "digit_share": RatioFeature("n_digits", "word_chars", -1),
    "punctuation_share": RatioFeature("n_punctuation", "word_chars", -1),
    "exclamations_per_word": RatioFeature("n_exclamations", "n_words", -1),
    "duplicate_line_share": RatioFeature("n_dup_lines", "n_lines", -1),
    "repeated_word_share": RatioFeature("n_repeat_words", "n_words", -1),
    "top_word_share": RatioFeature("n_top_word", "n_words", -1),
    "distinct_word_share": RatioFeature("n_distinct_words", "n_words", 0),
    "short_word_share": RatioFeature("n_short_words", "n_words", +1),
    "full_stops_per_word": RatioFeature("n_full_stops", "n_words", 0),
    "word_length": RatioFeature("word_chars", "n_words", 0),
    "line_length": RatioFeature("n_words", "n_lines", 0),
}


def text_counts(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Compute all counts, keyed by name, with one value per text."""
    starts, ends = word_spans(texts)
    words = starts.with_values(span_hashes(texts.values, starts.values, ends))
    vocabulary, frequencies = row_value_counts(words)
    lines = _line_hashes(texts, starts.values)
    histogram = np.array([np.bincount(text, minlength=256) for text in texts])
    return {
        name: histogram[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    } | {
        "n_words": words.lengths,
        "n_distinct_words": vocabulary.lengths,
        "n_top_word": vocabulary.totals(frequencies, np.maximum),
        "n_short_words": words.totals(ends - starts.values <= SHORT_WORD_BYTES),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - row_value_counts(lines)[0].lengths,
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per ``FEATURES`` entry. A zero denominator yields 0."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom, _ in FEATURES.values()
        ]
    )


def _line_hashes(texts: RaggedArray, word_starts: np.ndarray) -> RaggedArray:
    """Hash each non-blank line, excluding its trailing newline."""
    bounds = np.union1d(np.flatnonzero(texts.values == ord("\n")) + 1, texts.offsets)
    has_word = np.diff(np.searchsorted(word_starts, bounds)) > 0
    starts = bounds[:-1][has_word]
    ends = bounds[1:][has_word]
    ends = ends - (texts.values[ends - 1] == ord("\n"))
    return RaggedArray(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngrams = window_hashes(words, REPEAT_WINDOW_WORDS)
    counts = np.zeros(len(words), np.int64)
    for text_idx in np.flatnonzero(
        row_value_counts(ngrams)[0].lengths < ngrams.lengths
    ):
        _, inverse, frequencies = np.unique(
            ngrams[text_idx], return_inverse=True, return_counts=True
        )
        repeat_starts = np.flatnonzero(frequencies[inverse] > 1)
        counts[text_idx] = (
            np.minimum(np.diff(repeat_starts), REPEAT_WINDOW_WORDS).sum()
            + REPEAT_WINDOW_WORDS
        )
    return counts
