"""Predicted pairs as headerless ``customer_id,product_id`` CSV, one output per batch.

An output is a folder of part files under the file's name, so that no single task has to write it.
The readers take plain files as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from basketcast.functions.text import ID_PATTERN
from basketcast.runtime import run_concurrently, scratch_folder, union_with_label
from basketcast.sources import files
from basketcast.sources.names import PAIR_FILE
from basketcast.sources.schemas import (
    BATCH_PAIR_KEY,
    BATCH_PAIRS,
    PAIR_KEY,
    PAIRS,
    SUBMITTED_LINES,
    to_ddl,
    create_empty_df,
)
from basketcast.sources.tables import write_table

_ID_FIELD_PATTERN = rf"[ \r]*+{ID_PATTERN}[ \r]*+"
_PAIR_LINE_PATTERN = rf"\A{_ID_FIELD_PATTERN},{_ID_FIELD_PATTERN}\z"


def write_pair_file(pairs_df: DataFrame, out_dir: str, batch_no: int) -> None:
    """Write one batch's pairs, even if empty, overwriting any existing output for that batch."""
    pairs_df.select(*PAIR_KEY).write.mode("overwrite").csv(
        f"{out_dir}/{PAIR_FILE.format(batch_no)}"
    )


def write_pair_files(
    pairs_df: DataFrame, out_dir: str, batch_numbers: Sequence[int]
) -> None:
    """Write the outputs for the given batches, leaving those of other batches unchanged.

    The pairs are computed once into a staging table partitioned by batch; each output reads only its partition.
    """
    spark = pairs_df.sparkSession
    with scratch_folder(spark) as staging_dir:
        staged_df = write_table(
            pairs_df.select(*BATCH_PAIR_KEY), staging_dir, ["batch_no"]
        )
        run_concurrently(
            spark,
            lambda n: write_pair_file(
                staged_df.where(col("batch_no") == n), out_dir, n
            ),
            batch_numbers,
        )


def read_pair_files(
    spark: SparkSession, input_dir: str, batch_numbers: Sequence[int]
) -> DataFrame:
    """Read outputs written by this library, returning one row per line with its ``batch_no``."""
    if not batch_numbers:
        return create_empty_df(spark, BATCH_PAIRS)
    dfs_by_batch = {
        n: spark.read.csv(
            f"{input_dir}/{PAIR_FILE.format(n)}", to_ddl(PAIRS), mode="FAILFAST"
        )
        for n in batch_numbers
    }
    return union_with_label("batch_no", dfs_by_batch)


def read_pair_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw lines of the prediction files in a directory as ``file_name`` and ``line_text``."""
    file_names = [
        name
        for name in files.list_names(spark, input_dir, PAIR_FILE.glob)
        if PAIR_FILE.parse(name) is not None
    ]
    if not file_names:
        return create_empty_df(spark, SUBMITTED_LINES)
    lines = spark.read.text(
        [f"{input_dir}/{name}" for name in file_names], lineSep="\n"
    )
    return lines.select(
        PAIR_FILE.in_path("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a batch number and customer-product pair, keeping duplicates.

    Validation is stricter than the CSV reader's, which would accept signs and quotes.
    """
    id_cols = [
        substring_index("line_text", ",", index).try_cast("bigint").alias(key)
        for index, key in zip((1, -1), PAIR_KEY)
    ]
    return (
        PAIR_FILE.numbered(lines).where(_is_well_formed()).select("batch_no", *id_cols)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_pair_lines``, with their file name and a ``reason``."""
    reason = when(~PAIR_FILE.fits(col("file_name")), "stray_file").when(
        ~_is_well_formed(), "malformed_line"
    )
    return lines.withColumn("reason", reason).where(col("reason").isNotNull())


def _is_well_formed() -> Column:
    return coalesce(col("line_text").rlike(_PAIR_LINE_PATTERN), lit(False))
