"""Detect and mask personal data (PII). See ``recognisers`` for the supported entity types."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    make_valid_utf8,
    transform,
)

from basketcast.llm.ragged import RaggedArray
from basketcast.llm.recognisers import RECOGNISERS, Recogniser, Span, find_spans
from basketcast.llm.words import make_text_udf

MIN_SCORE = 0.5
BATCH_BYTES = 8 << 20

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double>>"


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``score`` structs.

    Spans are sorted by start, then by recogniser order. Offsets are in code points, and ``end`` is exclusive.
    Validated e-mail and IPv4 addresses, card numbers and international phone numbers are always reported, even where
    they overlap. Other entity types must reach ``min_score``. Null or empty text has no spans. Rows are scanned
    independently, even if their ids are null or duplicated, in time linear in the text length.
    """

    def detect_spans(texts: RaggedArray) -> pa.ListArray:
        spans_by_row = {
            row: spans for row, _, spans in _scan_texts(texts, recognisers, min_score)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    spans = make_text_udf(docs.sparkSession, detect_spans, _SPANS_SCHEMA, BATCH_BYTES)(
        make_valid_utf8("text")
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``. Overlapping spans merge under the first tag."""

    def mask_texts(texts: RaggedArray) -> pa.StringArray:
        masked_by_row = {
            row: _mask_spans(text, spans)
            for row, text, spans in _scan_texts(texts, recognisers, min_score)
        }
        return pa.array(
            [masked_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    masked_text = make_text_udf(docs.sparkSession, mask_texts, "string", BATCH_BYTES)(
        make_valid_utf8("text")
    )
    return docs.withColumn("text", coalesce(masked_text, "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _scan_texts(
    texts: RaggedArray, recognisers: Sequence[Recogniser], min_score: float
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text with PII. A recogniser runs only if its hint regex matches."""
    strings = texts.to_binaries().view(pa.large_string())
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(strings, "|".join(rec.hint for rec in recognisers))
    )
    strings = strings.take(candidate_rows)
    hint_matches = np.column_stack(
        [pc.match_substring_regex(strings, rec.hint) for rec in recognisers]
    )
    for row, text, hints in zip(
        candidate_rows.tolist(), strings.to_pylist(), hint_matches
    ):
        if spans := find_spans(
            text,
            [rec for rec, has_hint in zip(recognisers, hints) if has_hint],
            min_score,
        ):
            yield row, text, spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
