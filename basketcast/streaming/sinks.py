"""A streaming sink that deduplicates rows by key across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketcast.sources.schemas import Schema
from basketcast.sources.tables import read_table, write_table


@dataclass(frozen=True)
class DeduplicatingSink:
    """A table sink that inserts only rows whose keys are not already stored.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. The sink anti-joins
    against the table instead. Duplicates share the same value in the ``bucket`` partition column, so only the
    affected partitions are read. Each micro-batch writes its own partition, which a retry overwrites.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    bucket: str

    def add(
        self, df: DataFrame, partition_values: Sequence[int], epoch_id: int
    ) -> None:
        """Insert a micro-batch's rows with unseen keys. ``df`` must be distinct and within ``partition_values``."""
        stored_df = read_table(self.spark, self.path, self.schema | {"step": "bigint"})
        existing_df = stored_df.where(
            (col("step") < epoch_id) & col(self.bucket).isin(list(partition_values))
        )
        new_df = df.join(existing_df, list(self.keys), "left_anti").select(*self.schema)
        write_table(new_df, f"{self.path}/step={epoch_id}", [self.bucket])

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)


def collect_distinct_values(df: DataFrame, column: str) -> list[int]:
    """Return the sorted distinct values of ``column``, such as the batch or week numbers in a micro-batch."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
