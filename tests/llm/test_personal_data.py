"""All addresses, numbers and secrets here are made up for the tests."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import jobs
from basketcast.llm.personal_data import (
    MIN_SCORE,
    find_personal_data,
    mask_personal_data,
)
from basketcast.llm.recognisers import RECOGNISERS, find_spans
from basketcast.llm.tables import read_table
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    luhn_terms = [
        digit if position % 2 == 0 else 2 * digit
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+-_ (é🙂٣",
    "a",
    "b.c",
    "0",
    "1.",
    "255.",
    "256",
    "0000001",
    "4111111111111111",
    "+1 555 010",
]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_DETECTORS[kind][1](match[0])
        ),
        key=lambda s: s[1],
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_email_ip_card_and_phone_spans_match_reference_detectors(text):
    assert [
        span[:3]
        for span in find_spans(text, RECOGNISERS, MIN_SCORE)
        if span.kind in REFERENCE_DETECTORS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "+1",
        "+1(",
        "=",
        "=a",
        "abcd:",
        "DE00",
        "(",
        "1-",
        "4",
        "4111 ",
    ],
)
def test_repetitive_input_does_not_cause_quadratic_runtime(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + " 1.2.3.4 @", RECOGNISERS, MIN_SCORE)
    assert time.process_time() - start_time < 5


def test_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.85)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE89370400440532013001.": [],
        "4111 1111 1111 1111": [("card", 0.7)],
        "Visa: 4111 1111 1111 1111": [("card", 1.0)],
        "Serial 4111 1111 1111 1111": [("card", 0.4)],
        "Visa: 4111 1111 1111 1112": [],
        "SSN 123-45-6789": [("ssn", 0.75)],
        "SSN 666-45-6789": [],
        "Room 123-45-6789": [],
        "Call (555) 010-9999": [("local_phone", 0.6)],
        "Call +1 (555) 010-9999": [("phone", 1.0)],
        "Total 5550109999": [],
        "from 2001:db8::7 at 12:30:45": [("ipv6", 0.6)],
        'api_token = "0123456789abcdef0123"': [("secret", 0.6)],
        'colour = "0123456789abcdef0123"': [],
    }
    actual = collect_sorted_tuples(find_personal_data(documents(spark, list(cases))))
    assert [[(span.kind, span.score) for span in spans] for _, spans in actual] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111 12/27", {"adjoined_card": "4111 1111 1111 1111"}),
        ("line 17 378282246310005", {"adjoined_card": "378282246310005"}),
        ("3782-822463-10005 123", {"adjoined_card": "3782-822463-10005"}),
        (
            "+1 (555) 010-9999 192.168.0.1",
            {"adjoined_phone": "+1 (555) 010-9999", "ip": "192.168.0.1"},
        ),
        ("4111 1111 1111 1112 12/27", {}),
        ("serial 4111 1111 1111 1111 12/27", {}),
        (" ".join(map(str, range(1990, 2040))), {}),
    ],
)
def test_detects_cards_and_phones_adjacent_to_other_numbers(text, expected):
    assert {
        span.kind: text[span.start : span.end]
        for span in find_spans(text, RECOGNISERS, MIN_SCORE)
    } == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = with_conflicting_columns(
        documents(spark, ["🙂 me@10.0.0.1 or +1 555 010 9999!", *EDGE_CASE_TEXTS])
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert [text for _, text in collect_sorted_tuples(masked_df, "doc_id", "text")] == [
        "🙂 <EMAIL> or <PHONE>!",
        *EDGE_CASE_TEXTS,
    ]


def test_job_matches_reference_detectors(spark, sample_dir, tmp_path):
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    overlapping_pii = (
        "🙂 1.2.3.4@a.b +4111111111111111 a@b.c_d@e.f "
        + "word " * 50_000
        + "+1 555 010 9999"
    )
    rows = [
        (None, overlapping_pii),
        *rows,
        (1000, None),
        (1001, ""),
        (1002, overlapping_pii),
        (1002, overlapping_pii),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    for (doc_id, text), row in zip(
        rows,
        collect_sorted_tuples(jobs.personal_data_report(spark, str(tmp_path))),
        strict=True,
    ):
        spans = reference_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row[6].split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == formatted_spans
