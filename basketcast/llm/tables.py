"""Corpus input tables, and materialised intermediate tables with size statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    NumericType,
    StructField,
)

from basketcast.llm import bloom
from basketcast.operators.joins import salted_join
from basketcast.runtime import materialise, compute_task_count
from basketcast.sources import files
from basketcast.sources.schemas import InputError, Schema, enforce_schema

SCHEMAS: dict[str, Schema] = {
    "documents": {"doc_id": "bigint", "text": "string", "source": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}
BROADCAST_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS``. Raises ``InputError`` if the table or a required column is missing."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"the input table {name} is missing: {path}")
    return enforce_schema(spark.read.parquet(path), SCHEMAS[name], name)


@dataclass(frozen=True)
class MaterialisedTable:
    """A DataFrame materialised to shared storage, with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> MaterialisedTable:
        df = materialise(df)
        row_bytes = sum(_byte_size(field) for field in df.schema)
        n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
        return cls(
            df.coalesce(compute_task_count(df.sparkSession, n_bytes or 0, 64 << 20)),
            n_rows,
            n_bytes or 0,
        )

    def join_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to this table. Broadcast the table if it is small, otherwise salt to handle skew in ``df``."""
        if self.n_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.rows), list(join_keys), how)
        return salted_join(df, self.rows.hint("merge"), join_keys, how)

    def join_to_wide(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like ``join_to``, but optimised for wide rows that contain full texts and are mostly unmatched.

        If the join keys fit in a bounded-size Bloom filter, only rows that pass the filter are shuffled.
        """
        if self.n_bytes <= BROADCAST_BYTES or self.n_rows > bloom.MAX_KEYS:
            return self.join_to(df, join_keys, how)
        candidates, unmatched = bloom.split_by_bloom_filter(
            df, self.rows, join_keys, self.n_rows
        )
        joined = self.join_to(candidates, join_keys, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "anti")
            else joined
        )


def nest_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys`` and nest the full row in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(*keys, struct("*").alias("row"))


def _byte_size(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return lit(8)
    value = col(field.name)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        length = 8 * array_size(value)
    else:
        length = octet_length(
            value if isinstance(field.dataType, BinaryType) else value.cast("string")
        )
    return 8 + coalesce(length.cast("bigint"), lit(0))
