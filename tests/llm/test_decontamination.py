import random

import numpy as np
import pytest

from basketcast.llm import decontamination, jobs
from basketcast.llm.decontamination import drop_contaminated, find_contamination
from basketcast.llm.simhash import (
    HASHES_PER_CHUNK,
    HammingIndex,
    CumulativeVotes,
    sliding_fingerprints,
)
from basketcast.llm.tables import read_table
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


@pytest.mark.parametrize("width", [1, 7, 4095])
def test_sliding_fingerprints_match_weighted_majority_vote(width):
    rng = np.random.default_rng(width)
    hashes = rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), width + 20)
    weights = rng.integers(7 if width > 100 else 0, 9, len(hashes))
    votes = weights[:, None] * (
        2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    )
    majority_bits = (
        np.flatnonzero(votes[start : start + width].sum(axis=0) > 0).tolist()
        for start in range(21)
    )
    expected = [sum(1 << bit for bit in bits) for bits in majority_bits]
    assert CumulativeVotes(hashes, weights).fingerprints(width).tolist() == expected


@pytest.mark.parametrize(
    "n_hashes",
    [0, 3, HASHES_PER_CHUNK, HASHES_PER_CHUNK + 1, 3 * HASHES_PER_CHUNK + 40],
)
def test_fingerprints_are_independent_of_chunk_boundaries(n_hashes):
    rng = np.random.default_rng(n_hashes)
    hashes = rng.integers(2**64, size=n_hashes, dtype=np.uint64)
    weights = rng.integers(9, size=n_hashes)
    for width, fingerprints in sliding_fingerprints(
        hashes, weights, [1, 5, 56]
    ).items():
        assert (
            fingerprints.tolist()
            == CumulativeVotes(hashes, weights).fingerprints(width).tolist()
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(12), replace=False))
        for _ in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        np.column_stack(HammingIndex(fingerprints, radius).search(queries)).tolist()
        == expected.tolist()
    )


def test_detects_copies_at_any_offset_without_flagging_clean_texts(spark):
    rng = random.Random(4)
    items = [generate_text(rng, n_words) for n_words in (5, 13, 31, 47, 63, 300, 5000)]
    filler = generate_text(rng, 90_000)
    copies = [
        (f"{items[0]} {generate_text(rng, 50)}", 0, 0),
        (f"{generate_text(rng, 50)} {items[1]}", 1, 50),
        (items[2], 2, 0),
        (
            f"{generate_text(rng, 9)} “{' — '.join(split_words(items[3])).replace('a', 'A').replace('é', 'É')}”",
            3,
            9,
        ),
        (f"{filler} {items[4]} {generate_text(rng, 20)}", 4, 90_000),
        (f"{generate_text(rng, 3)} {items[5]}", 5, 3),
        (f"{generate_text(rng, 3)} {items[6]}", 6, 3),
    ]
    shuffled = " ".join(rng.sample(split_words(items[3]), 47))
    halves = " ".join(split_words(items[2])[:15]), " ".join(split_words(items[2])[15:])
    clean_texts = [
        *EDGE_CASE_TEXTS,
        filler,
        shuffled,
        f"{filler[:300]} {halves[0]}",
        f"{halves[1]} {filler[:300]}",
        "Yes it is.",
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for text, *_ in copies] + clean_texts)
    )
    results = collect_sorted_tuples(
        find_contamination(
            docs, make_benchmark_df(spark, [*items, None, "", "Yes it is."])
        )
    )
    assert results[: len(copies)] == [
        (doc_id, True, 1, 1.0, item_id, offset)
        for doc_id, (_, item_id, offset) in enumerate(copies)
    ]
    assert {row[1:] for row in results[len(copies) :]} == {(False, 0, None, None, None)}


def test_detects_most_lightly_edited_copies(spark):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randint(30, 80)) for _ in range(200)]
    texts = [
        f"{generate_text(rng, 30)} {apply_random_edits(rng, item, 1)} {generate_text(rng, 30)}"
        for item in items
    ]
    flagged_rows = (
        find_contamination(documents(spark, texts), make_benchmark_df(spark, items))
        .where("contaminated")
        .collect()
    )
    assert len(flagged_rows) >= 198
    assert all(
        row.item_id == row.doc_id and 0.5 <= row.similarity < 1 for row in flagged_rows
    )


def test_detects_long_partial_quotes_but_not_short_ones(spark):
    rng = random.Random(7)
    items = [generate_text(rng, rng.randint(30, 120)) for _ in range(100)]

    def make_text_with_quote(item, fraction):
        words = split_words(item)
        n_quoted = round(fraction * len(words))
        start = rng.randint(0, len(words) - n_quoted)
        return f"{generate_text(rng, 40)} {' '.join(words[start : start + n_quoted])} {generate_text(rng, 40)}"

    docs = documents(
        spark,
        [
            make_text_with_quote(item, fraction)
            for fraction in (0.8, 0.4)
            for item in items
        ],
    )
    flagged_df = find_contamination(docs, make_benchmark_df(spark, items)).where(
        "contaminated"
    )
    assert collect_sorted_tuples(flagged_df, "doc_id", "item_id") == [
        (n, n) for n in range(100)
    ]


def test_drop_contaminated_handles_sharded_benchmark_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 1000)
    rng = random.Random(6)
    items = [generate_text(rng, 30) for _ in range(10)]
    docs = with_conflicting_columns(
        documents(
            spark, [*items, "clean", "clean", None], [None] * 5 + [7] * 7 + [None]
        )
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (7, "clean"),
        (7, "clean"),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 13


def test_benchmark_leaks_flags_documents_containing_an_item(spark, larger_sample_dir):
    items = [
        row.text for row in read_table(spark, larger_sample_dir, "benchmark").collect()
    ]
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    expected = sorted(
        (doc.doc_id, any(item in doc.text for item in items)) for doc in docs
    )
    assert (
        collect_sorted_tuples(
            jobs.benchmark_leaks(spark, larger_sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
