import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketcast.llm import hyperminhash, jobs, near_duplicates
from basketcast.llm.components import connected_components
from basketcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketcast.llm.ragged import RaggedArray
from basketcast.llm.tables import read_table
from basketcast.llm.words import shingle_sets
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def extract_shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        smaller, larger = sorted((find_root(src), find_root(dst)))
        parent[larger] = smaller
    return {node: find_root(node) for node in nodes}


def brute_force_deduplicate(texts_by_id):
    shingles_by_id = {
        doc_id: extract_shingles(text) for doc_id, text in texts_by_id.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingles_by_id.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        edges += [
            (doc_id, other_id)
            for other_id, n in overlaps.items()
            if 100 * n >= 75 * (len(shingles) + len(shingles_by_id[other_id]) - n)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = reference_connected_components(shingles_by_id, edges)
    return sorted(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    )


def to_ragged_hashes(*hash_sets):
    return RaggedArray.from_lengths(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        np.array([len(s) for s in hash_sets]),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÄä \n\t\x00", max_size=40), min_size=2, max_size=5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(RaggedArray.from_texts(pa.array(texts, pa.string())), 5)
    ]
    unhashed = [extract_shingles(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    bucket = 9
    leading_zeros = 3
    mantissa = 0b1011001110
    min_hash = bucket << 56 | (1 << 10 | mantissa) << (56 - leading_zeros - 11)
    registers = hyperminhash.compute_registers(
        to_ragged_hashes(np.array([min_hash, min_hash | 1 << 55], np.uint64))
    )
    assert np.flatnonzero(registers[0]).tolist() == [bucket]
    assert divmod(int(registers[0, bucket]), 1 << 10) == (leading_zeros + 1, mantissa)


def test_expected_collisions_match_observed_collisions_for_disjoint_sets():
    rng = np.random.default_rng(0)
    registers = hyperminhash.compute_registers(
        to_ragged_hashes(*rng.integers(2**64, size=(400, 3000), dtype=np.uint64))
    )
    collisions = [(registers[:i] == registers[i]).sum(axis=1) for i in range(400)]
    expected = hyperminhash.expected_collisions(3000, np.array([3000]))[0]
    assert np.concatenate(collisions).mean() == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("union", [4, 8, 64, 2000])
def test_pairs_at_threshold_share_an_lsh_band_and_meet_jaccard_lower_bound(union):
    hashes = np.random.default_rng(union).integers(
        2**64, size=(1000, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        hyperminhash.compute_registers(to_ragged_hashes(*rows))
        for rows in (hashes, hashes[:, : union * 3 // 4])
    )
    banding = hyperminhash.LshBanding.for_threshold(0.75)
    band_matches = banding.keys(full_sketches) == banding.keys(subset_sketches)
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.75**banding.n_rows, abs=0.015)
    sizes = np.array([union * 3 // 4])
    results = [
        hyperminhash.estimate_jaccard(full, union, subset[None], sizes)
        for full, subset in zip(full_sketches, subset_sketches)
    ]
    estimates, n_used = np.hstack(results)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert (estimates >= hyperminhash.estimate_lower_bound(0.75, n_used)).all()


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
        (-1, 600),
        (600, -1),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert collect_sorted_tuples(actual.rows) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_grouping_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    long_text = generate_text(rng, 120_000)
    at_threshold = [" ".join(words), " ".join(words[:79])]
    below_threshold = [" ".join(other_words), " ".join(other_words[:78])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    actual = collect_sorted_tuples(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)))
    assert [is_kept for *_, is_kept in actual[-6:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]


def test_dense_clusters_lose_no_duplicate_pairs(spark, monkeypatch, large_tables):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 70)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(120)
    ]
    variants += [apply_random_edits(rng, text, 3) for text in variants[:60]]
    texts = (
        variants
        + [generate_text(rng, 40)] * 100
        + [
            f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}"
            for _ in range(80)
        ]
    )
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        near_duplicate_groups(documents(spark, texts))
    ) == brute_force_deduplicate(dict(enumerate(texts)))


def test_job_matches_brute_force_deduplication(spark, larger_sample_dir):
    texts_by_id = dict(
        collect_sorted_tuples(
            read_table(spark, larger_sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(
        jobs.duplicate_groups(spark, larger_sample_dir)
    ) == brute_force_deduplicate(texts_by_id)


def test_deduplication_preserves_columns_null_ids_and_one_copy_of_identical_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
        (3, "c"),
        (3, "d"),
        (5, None),
    ]
