import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketcast.llm import jobs, simple8b, tokenizing
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.simple8b import PackedIds
from basketcast.llm.tables import read_table
from basketcast.llm.token_counts import count_tokens
from basketcast.llm.token_files import Frame, read_token_files, write_token_files
from basketcast.llm.tokenizing import Vocabulary, resolve_tokenizer_path
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *"  \n\t\r\v\f\x1c\x85\xa0\u180e \u200b \u3000\u0301'sAΣİ語🙂1.,<ßж×",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()

vocabulary = cache(Vocabulary.read)


@cache
def library(name):
    """Return a reference encoder that tokenizes a whole text with the upstream tokenizer library."""
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_splitting_and_caching_preserve_token_ids(name, texts):
    encoder = vocabulary(name).encoder
    batch = RaggedArray.from_texts(pa.array(texts))
    expected = [library(name)(text) for text in texts]
    assert encoder.cuts_texts == (name != PIECES)
    assert [ids.tolist() for ids in encoder.encode(batch)] == expected
    assert encoder.lengths(batch).tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_splitting_preserves_tokens_spanning_letters_and_punctuation(name):
    texts = [
        f"a{chr(code_point)}{separator}b"
        for code_point in range(0x500)
        for separator in ".)* "
    ]
    encoded = vocabulary(name).encoder.encode(RaggedArray.from_texts(pa.array(texts)))
    assert [
        text for text, ids in zip(texts, encoded) if ids.tolist() != library(name)(text)
    ] == []


def test_exceeding_batch_and_cache_limits_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 200)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 1000)
    rng = random.Random(8)
    texts = [
        "",
        generate_text(rng, 900),
        "",
        "y" * 700 + " z " + " " * 500 + generate_text(rng, 99),
        generate_text(rng, 5),
    ]
    encoded = Vocabulary.read(BYTE_LEVEL).encoder.encode(
        RaggedArray.from_texts(pa.array(texts))
    )
    assert [ids.tolist() for ids in encoded] == [
        library(BYTE_LEVEL)(text) for text in texts
    ]


def test_cached_token_ids_count_towards_memory_limit(monkeypatch):
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 200)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 20_000)
    rng = random.Random(3)
    encoder = Vocabulary.read(BYTE_LEVEL).encoder
    for _ in range(100):
        # Build synthetic words from random letters so that no word repeats.
        text = " ".join("".join(rng.choices("qxzjkvw", k=15)) for _ in range(10))
        assert encoder.encode(
            RaggedArray.from_texts(pa.array([text]))
        ).values.tolist() == library(BYTE_LEVEL)(text)
        assert encoder._known_pieces.nbytes + encoder._known_ids.values.nbytes < 21_000


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2048,
        "a " * 2049,
        "a<|endoftext|> b",
        *[generate_text(random.Random(9), 50_000)] * 2,
    ]
    ids = [*range(len(texts) - 3), None, 99, 99]
    lengths = [len(library(WORD_LEVEL)(text or "")) for text in texts]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for doc_id, text, n in zip(ids, texts, lengths)
    ]
    actual_df = count_tokens(
        with_conflicting_columns(documents(spark, texts, ids)), WORD_LEVEL
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)


def reference_pack(values):
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())
        ):
            if len(values) >= count and all(
                value < 1 << width if width else value == 1 for value in values[:count]
            ):
                payload = (
                    sum(
                        value << slot * width
                        for slot, value in enumerate(values[:count])
                    )
                    if width
                    else 0
                )
                words.append(selector << 60 | payload)
                values = values[count:]
                break
    return words


EDGE_IDS = st.sampled_from([0, 1, 2, 32766, 32767, 32768, 2**32 - 1]) | st.integers(
    0, 32
).map(lambda n: 2**n - 1)
TOKEN_ID_RUNS = st.lists(
    st.tuples(EDGE_IDS, st.integers(1, 5) | st.integers(1, 700)), max_size=12
).map(lambda runs: [value for value, length in runs for _ in range(length)])


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_ID_RUNS, max_size=3))
def test_vectorised_packing_matches_per_row_greedy_packing(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    packed = simple8b.pack(
        RaggedArray.from_lengths(values, np.array([len(row) for row in rows], int))
    )
    assert [words.tolist() for words in packed] == [reference_pack(row) for row in rows]


@settings(deadline=None, database=None)
@given(TOKEN_ID_RUNS, st.data())
def test_packed_ids_round_trip_for_any_slice(ids, data):
    packed = PackedIds.encode(np.array(ids, np.uint32))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.decode(0, len(ids)).tolist() == ids
    assert packed.decode(start, stop).tolist() == ids[start:stop]


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    packed = PackedIds.encode(np.array([5] * 9 + [50_000] + [5] * 10, np.uint32))
    assert (len(packed.slots.values), len(packed.escapes.values)) == (1, 1)


def test_edge_case_rows_round_trip_in_order_across_token_files(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300) for _ in range(40)),
        generate_text(rng, 400_000),
    ]
    rows = [
        *zip(rng.sample(range(-50, 50), len(texts)), texts),
        (None, "no id"),
        *[(2**62, "copy")] * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    manifest = write_token_files(
        docs, str(tmp_path), BYTE_LEVEL, end_id=50256, n_files=4
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assert len(manifest) == 4
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, [*library(BYTE_LEVEL)(text or ""), 50256]) for doc_id, text in rows]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    with pytest.raises(ValueError, match="cut short"):
        Frame.read(pa.BufferReader((tmp_path / manifest[0]["name"]).read_bytes()[:100]))


def test_encoding_job_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*library(BYTE_LEVEL)(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(jobs.encode_corpus(spark, sample_dir)) == expected
