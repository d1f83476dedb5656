import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from basketcast.llm import jobs, key_tables
from basketcast.llm.lm_scoring import LanguageModel
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def extract_context_symbol_pairs(text, order):
    data = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [
        (data[position - order : position], data[position])
        for position in range(order, len(data))
    ]


class ReferencePpm:
    """Textbook implementation of PPM with escape method C and exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for context, byte in (
            pair for text in texts for pair in extract_context_symbol_pairs(text, order)
        ):
            for offset in range(order + 1):
                self.counts[context[offset:]][byte] += 1

    def probability(self, context, byte):
        probability, excluded = 1.0, set()
        for symbol_counts in filter(
            None,
            (self.counts.get(context[offset:]) for offset in range(self.order + 1)),
        ):
            total = sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            ) + len(symbol_counts)
            if byte in symbol_counts:
                return probability * symbol_counts[byte] / total
            probability *= len(symbol_counts) / total
            excluded |= set(symbol_counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*pair))
            for pair, n in Counter(
                extract_context_symbol_pairs(text, self.order)
            ).items()
        )


def tokenize_words(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("head_keys", [key_tables.HEAD_KEYS, 20])
def test_job_matches_reference_models_regardless_of_broadcast_key_limit(
    spark, tmp_path, monkeypatch, head_keys
):
    monkeypatch.setattr(key_tables, "HEAD_KEYS", head_keys)
    rng = random.Random(12)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(50))])
    )
    rows += [
        rows[20],
        (None, "no id"),
        *((100 + n, f"{chr(0x400 + 40 * n)} unseen{n}") for n in range(20)),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))

    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize_words(text))
    ppm = ReferencePpm(train_texts, 5)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    actual = collect_sorted_tuples(jobs.language_model_scores(spark, str(tmp_path)))
    for (doc_id, text), row in zip(rows, actual, strict=True):
        frequencies = [counts[token] for token in tokenize_words(text)]
        unigram_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert row[:5] == (
            doc_id,
            doc_id in held_out_ids,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row[5:7] == pytest.approx((unigram_score, ppm.score(text)))


def test_probabilities_sum_to_one_and_unseen_text_needs_fewer_bits_than_noise(spark):
    rng = random.Random(13)
    model = LanguageModel.train(
        documents(spark, [generate_text(rng, 200) for _ in range(50)]), order=3
    )
    contexts = [
        int.from_bytes(context, "big")
        for context in (b"the", b"zhe", b"\x01\x02\x03", b"\xff\xff\xff")
    ]
    ngrams_df = spark.createDataFrame(
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
        "key bigint",
    )
    totals = Counter()
    for key, log_prob in model.trie.log_probabilities(ngrams_df).collect():
        totals[key >> 8] += 10**log_prob
    assert totals == pytest.approx(dict.fromkeys(contexts, 1.0))

    text = generate_text(rng, 200)
    shuffled = "".join(rng.sample(text, len(text)))
    (_, text_bpb), (_, shuffled_bpb) = collect_sorted_tuples(
        model.score(documents(spark, [text, shuffled])), "doc_id", "bits_per_byte"
    )
    assert text_bpb < 3 < 6 < shuffled_bpb


def test_model_trained_on_empty_corpus_is_uniform_over_bytes(spark):
    scores_df = LanguageModel.train(documents(spark, [])).score(
        documents(spark, ["a b"])
    )
    assert collect_sorted_tuples(scores_df) == [
        pytest.approx((0, 3, 0, 0, 0.0, 4 * math.log10(1 / 256), 8.0))
    ]
