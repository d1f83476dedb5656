import math
import random
from collections import Counter, defaultdict

import pytest

from basketcast.llm.mixing import MixConfig, mix_documents, plan_copies
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)

MIX = MixConfig((3, 1, 2), budget=1.5)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    counts = {
        "B": 300,
        "a": 1500,
        "": 40,
        "null": 200,
        None: 200,
        "\uffff": 300,
        "🙂": 300,
        "single": 1,
    }
    rows = [
        (source, "w " * int(rng.lognormvariate(4, 1.2)))
        for source, n in counts.items()
        for _ in range(n)
    ]
    rows += [("a", text) for text in EDGE_CASE_TEXTS] + [
        ("wordless", None),
        ("🙂", "w " * 30_000),
    ]
    rows = [(doc_id, source, text) for doc_id, (source, text) in enumerate(rows)]
    return rows + rows[:5] + [(None, "B", "no id"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ids, sources, texts = map(list, zip(*rows))
    return with_conflicting_columns(documents(spark, texts, ids, sources))


@pytest.fixture(scope="module")
def planned(docs):
    plan_df = plan_copies(docs, MIX)
    assert not uses_python_workers(plan_df)
    return plan_df.collect()


def group_by_source(plan_rows):
    groups = defaultdict(list)
    for row in plan_rows:
        groups[row.source].append(row)
    return groups


def test_sizes_and_targets_match_reference_allocation(rows, planned):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    assert Counter(
        (row.doc_id, row.size, row.source_size) for row in planned
    ) == Counter(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, source, text in rows
    )
    assert {row.source: row.target for row in planned} == pytest.approx(
        reference_targets(sizes)
    )


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(planned):
    for group in group_by_source(planned).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5, abs=0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 1e-9 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounded_copy_counts_meet_targets_within_tolerance(planned):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        for row in planned
    )
    assert all(row.taken == row.copies * row.size for row in planned)
    for group in group_by_source(planned).values():
        abs_error = abs(sum(row.taken for row in group) - group[0].target)
        assert abs_error <= (
            0.005 * group[0].target
            if len(group) >= 200
            else max(row.size for row in group) / 2
        )


def test_mix_matches_planned_copies_regardless_of_query_plan_and_partitioning(
    docs, planned, large_tables
):
    mixed_df = mix_documents(docs.repartition(5), MIX)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in planned for _ in range(row.copies)
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "source")) == expected


def test_named_weights_exclude_unlisted_sources_and_excess_budget_is_capped_at_max_copies(
    spark,
):
    docs = documents(spark, ["a b", "c", "d e f"], sources=["books", None, "spam"])
    plan_df = plan_copies(
        docs, MixConfig({"books": 1, None: 5}, budget=10, max_copies=3)
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (0, 6.0, 3),
        (1, 3.0, 3),
        (2, 0.0, 0),
    ]
