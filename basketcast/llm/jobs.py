"""Corpus jobs. Each applies one operator to a full input table in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, sha2

from basketcast.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    token_files,
    url_filter,
    warc,
)
from basketcast.llm.lm_scoring import LanguageModel
from basketcast.llm.personal_data import find_personal_data, format_spans
from basketcast.llm.recognisers import RECOGNISERS
from basketcast.llm.tables import read_table
from basketcast.llm.token_counts import count_tokens
from basketcast.llm.url_filter import Rule
from basketcast.runtime import resolve_output_dir

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicate documents under their smallest ID and mark that document as the one to keep."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs_df, benchmark_df)


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_train_rows: int = quality.MAX_TRAIN_ROWS
) -> DataFrame:
    """Train a quality classifier on the labelled documents and apply it to all documents."""
    docs_df = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs_df, read_table(spark, data_dir, "labels"), max_train_rows
    )
    return quality.assess_quality(docs_df, model)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and return the record metadata."""
    archive_dir = resolve_output_dir(spark, out_dir)
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    records_df = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, with_content=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length limit."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer, limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    return mixing.plan_copies(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using explicit URL rules, falling back to the spam rate of its path template."""
    is_spam = url_filter.looks_like_spam(col("url"), col("html"))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), is_spam, URL_RULES
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score every document with a language model trained on all folds except the held-out one.

    A document's fold is the CRC-32 of its ID as a string, modulo ``n_folds``. Null IDs are never held out.
    """
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(
        held_out_fold
    )
    scores_df = LanguageModel.train(docs_df.where(~is_held_out)).score(docs_df)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def encode_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Write the documents to token ID files, then read them back and return each document's location."""
    return encode_and_summarise(
        read_table(spark, data_dir, "documents"),
        resolve_output_dir(spark, out_dir),
        tokenizer,
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the high-confidence types."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    confident_kinds = [
        recogniser.kind for recogniser in RECOGNISERS if recogniser.certain
    ]
    counts = (
        array_size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in confident_kinds
    )
    digest = sha2(format_spans(_filter_spans_by_kind(*confident_kinds)), 256)
    return pii_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def encode_and_summarise(
    docs_df: DataFrame, folder: str, tokenizer: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Write token files and read back each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    token_files.write_token_files(docs_df, folder, tokenizer)
    tokens_df = token_files.read_token_files(docs_df.sparkSession, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))
