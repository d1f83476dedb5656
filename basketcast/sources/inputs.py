"""Readers for the order history, dimensions, weekly batches, submitted predictions and request log."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketcast.functions.values import nan_to_null
from basketcast.operators.dimensions import Dimensions
from basketcast.runtime import run_concurrently, create_small_df, union_all
from basketcast.sources import files, schemas
from basketcast.sources.names import BATCH_FILE
from basketcast.sources.pair_files import read_pair_lines
from basketcast.sources.schemas import InputError, Schema


class DataFolder:
    """Lazily loaded input tables, each stored as ``<table>.parquet`` in one directory.

    Weekly batches may come from the ``purchase_batches`` table, standalone ``batch_t<N>.parquet`` files in the
    directory, or both. Likewise, submitted predictions may come from the ``submitted_lines`` table or CSV files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def purchases(self) -> DataFrame:
        """The unfiltered order history."""
        return self._table("purchases", schemas.PURCHASES)

    @cached_property
    def customers(self) -> DataFrame:
        return _replace_nan_with_null(self._table("customers", schemas.CUSTOMERS))

    @cached_property
    def products(self) -> DataFrame:
        return _replace_nan_with_null(self._table("products", schemas.PRODUCTS))

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.customers, self.products)

    def core_tables(self) -> dict[str, DataFrame]:
        """Return purchases, customers and products by name. Raises ``InputError`` on a missing table or column."""
        return {
            "purchases": self.purchases,
            "customers": self.customers,
            "products": self.products,
        }

    @cached_property
    def deliveries(self) -> DataFrame:
        """All delivered order lines with their ``file_name``, including table rows with an invalid file name.

        Standalone files with invalid names are never read, because they may be partially written.
        """
        table_df = self._table("purchase_batches", schemas.DELIVERIES, optional=True)
        file_names = files.list_names(self.spark, self.path, BATCH_FILE.glob)
        file_dfs = run_concurrently(
            self.spark,
            self._loose_batch,
            [n for n in file_names if BATCH_FILE.parse(n) is not None],
        )
        return union_all(df.select(*schemas.DELIVERIES) for df in (table_df, *file_dfs))

    @property
    def batches(self) -> DataFrame:
        """The order lines of all batches, with ``batch_no``."""
        return BATCH_FILE.numbered(self.deliveries)

    @cached_property
    def batch_numbers(self) -> list[int]:
        """The delivered batch numbers in ascending order. Only the file name column is read."""
        file_names_df = (
            self.deliveries.select("file_name")
            .distinct()
            .where(BATCH_FILE.fits(col("file_name")))
        )
        return sorted(
            {BATCH_FILE.parse(row.file_name) for row in file_names_df.collect()}
        )

    @property
    def batch_list(self) -> DataFrame:
        return create_batch_numbers_df(self.spark, self.batch_numbers)

    @property
    def latest_batch_no(self) -> int | None:
        return max(self.batch_numbers, default=None)

    def batch(self, batch_no: int | None) -> DataFrame:
        """Return one batch's order lines, using predicate pushdown to skip the rest. ``None`` returns no rows."""
        file_names = [] if batch_no is None else BATCH_FILE.spellings(batch_no)
        batch_df = self.deliveries.where(col("file_name").isin(file_names))
        return batch_df.select(
            lit(batch_no).cast("int").alias("batch_no"), *schemas.PURCHASES
        )

    @property
    def latest_batch(self) -> DataFrame:
        return self.batch(self.latest_batch_no)

    @property
    def transactions(self) -> DataFrame:
        """The unfiltered union of the order history (with a null ``batch_no``) and all batches."""
        history_df = self.purchases.select(
            lit(None).cast("int").alias("batch_no"), *schemas.PURCHASES
        )
        return history_df.unionByName(self.batches)

    @cached_property
    def submitted_lines(self) -> DataFrame:
        """The raw text lines of the submitted prediction files."""
        table_df = self._table(
            "submitted_lines", schemas.SUBMITTED_LINES, optional=True
        )
        return table_df.select(*schemas.SUBMITTED_LINES).unionByName(
            read_pair_lines(self.spark, self.path)
        )

    @cached_property
    def requests(self) -> DataFrame:
        return self._table("service_requests", schemas.SERVICE_REQUESTS)

    @cached_property
    def baseline_mean(self) -> float | None:
        """The mean quantity saved by an earlier training run, or None if it is missing or not finite."""
        baseline_df = self._table(
            "drift_baseline", schemas.DRIFT_BASELINE, optional=True
        )
        row = baseline_df.where(col("feature") == "items").select("mean").first()
        return (
            row["mean"]
            if row and row["mean"] is not None and math.isfinite(row["mean"])
            else None
        )

    def _loose_batch(self, file_name: str) -> DataFrame:
        """Read one standalone batch file. Files are read separately because column order and date type may vary."""
        df = schemas.enforce_schema(
            self.spark.read.parquet(f"{self.path}/{file_name}"),
            schemas.PURCHASES,
            file_name,
        )
        return df.withColumn("file_name", lit(file_name))

    def _table(self, name: str, schema: Schema, optional: bool = False) -> DataFrame:
        path = f"{self.path}/{name}.parquet"
        if files.exists(self.spark, path):
            return schemas.enforce_schema(self.spark.read.parquet(path), schema, name)
        if optional and files.exists(self.spark, self.path):
            return schemas.create_empty_df(self.spark, schema)
        raise InputError(f"the input table {name} is missing: {path}")


def create_batch_numbers_df(
    spark: SparkSession, batch_numbers: Sequence[int]
) -> DataFrame:
    return create_small_df(
        spark, [{"batch_no": batch_no} for batch_no in batch_numbers], "batch_no int"
    )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )
