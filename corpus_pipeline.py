"""A five-stage pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output and the data directory with the auxiliary tables.
All but the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm import decontamination, jobs, mixing, near_duplicates, quality
from basketcast.llm.tables import read_table
from basketcast.runtime import resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by a model trained on the labelled documents."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster and deduplicate identical rows."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ``doc_id``."""
    return mixing.mix_documents(docs, jobs.TRAINING_MIX)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode all rows, including duplicates, to ``token_files`` in ``out_dir`` and return each row's location."""
    return jobs.encode_and_summarise(
        docs, f"{resolve_output_dir(spark, out_dir)}/token_files"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage.

    Stage outputs and token files go to ``out_dir``, which must be new. It defaults to a new path in shared storage.
    """
    run_dir = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"out_dir": run_dir} if stage is write_token_ids else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
