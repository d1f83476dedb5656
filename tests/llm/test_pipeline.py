import random
from collections import Counter

import pytest

import corpus_pipeline
from basketcast.cli import discover_jobs
from basketcast.llm import jobs
from basketcast.llm.tables import SCHEMAS, read_table
from basketcast.runtime import run_concurrently
from basketcast.sources.schemas import InputError, create_empty_df
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = generate_text(rng, 30)
    clean = [generate_text(rng, rng.randint(100, 300)) for _ in range(90)]
    contaminated = [
        f"{generate_text(rng, 80)} {benchmark_text} {generate_text(rng, 80)}"
        for _ in range(3)
    ]
    duplicates = [
        clean[0],
        clean[1].replace("a", "A"),
        apply_random_edits(rng, clean[2], 1),
    ]
    # Deliberately corrupted texts for the quality filter to drop.
    low_quality = [
        "### ".join(split_words(generate_text(rng, 100))) for _ in range(20)
    ] + EDGE_CASE_TEXTS
    texts = clean + contaminated + duplicates + low_quality
    rows = [
        (doc_id, text, (None, "books", "web")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    ids, texts, sources = map(
        list, zip(*rows, rows[5], (None, generate_text(rng, 100), "web"))
    )
    docs = with_conflicting_columns(documents(spark, texts, ids, sources))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(doc_id, int(doc_id < 96)) for doc_id in range(0, len(rows), 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, _ = (
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in stage_dfs
    )
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    assert filtered_ids == [None, *sorted([*range(96), 5])]
    assert deduplicated_ids == [None, *range(93)]
    assert decontaminated_ids == [None, *range(90)]
    n_words = [
        sum(len(split_words(row.text)) for row in df.collect()) for df in stage_dfs[2:4]
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)
    assert set(Counter(mixed_ids).values()) == {1, 2}
    assert [row.doc_id for row in result_df.orderBy("start").collect()] == mixed_ids


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    all_jobs = [corpus_pipeline.run, *discover_jobs([jobs]).values()]
    assert (
        run_concurrently(
            spark, lambda job: job(spark, str(tmp_path)).collect(), all_jobs
        )
        == [[]] * 11
    )


def test_input_error_reports_missing_table_or_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "pages.parquet"))
    with pytest.raises(InputError, match="documents is missing"):
        read_table(spark, str(tmp_path), "documents")
    with pytest.raises(InputError, match="page_id, url, html"):
        read_table(spark, str(tmp_path), "pages")
