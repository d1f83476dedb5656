"""Parquet table readers and writers, and idempotent merges into partitioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from basketcast.sources.files import Journal, Record, exists, remove_temp_dir
from basketcast.sources.schemas import Schema, to_ddl, create_empty_df

_FIRST_LOAD = "first-load"


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    is_arranged: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back.

    Set ``is_arranged`` to skip the shuffle when each task already holds only a few output partitions.
    """
    _create_writer(rows, partition_by, "static", is_arranged).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _create_writer(rows, partition_by, "dynamic").parquet(path)


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


class MergedTable:
    """A partitioned table that applies each named change exactly once. Supports one writer at a time.

    A change holds the full new contents of the affected partitions. It is staged next to the table before
    those partitions are overwritten, so an interrupted run loses no data: the next run publishes the
    staged change again. Each run deletes the changes it staged once they are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._staged = Journal(spark, f"{path}/journal/staged")
        self._applied = Journal(spark, f"{path}/journal/applied")

    def load_once(
        self,
        rows: Callable[[], DataFrame],
        note: Record | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Run the initial load unless it has already completed. See ``write_table`` for ``is_arranged``."""
        if _FIRST_LOAD not in self._applied:
            write_table(
                rows().select(*self.schema),
                f"{self.path}/data",
                self.partition_by,
                is_arranged,
            )
            self._applied.add(_FIRST_LOAD, note)

    def apply_once(
        self,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        note: Record | None = None,
        is_whole: bool = False,
    ) -> None:
        """Call ``merge_fn`` on the stored rows and overwrite the partitions it returns, or all if ``is_whole``."""
        self._finish()
        if name not in self._applied:
            write_table(
                merge_fn(self.read()).select(*self.schema),
                f"{self.path}/changes/{name}",
            )
            self._staged.add(name, {"note": note, "is_whole": is_whole})
            self._publish(name)
            remove_temp_dir(self.spark, f"{self.path}/changes/{name}")

    def last_note(self) -> Record:
        """Return the note of the last change in name order, falling back to the note of the initial load."""
        self._finish()
        return self._applied.read(max(self._staged.names(), default=_FIRST_LOAD))

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/data", self.schema)

    def _finish(self) -> None:
        for pending_name in set(self._staged.names()) - set(self._applied.names()):
            self._publish(pending_name)

    def _publish(self, name: str) -> None:
        record = self._staged.read(name)
        write_fn = write_table if record.get("is_whole") else replace_partitions
        staged_df = read_table(self.spark, f"{self.path}/changes/{name}", self.schema)
        write_fn(staged_df, f"{self.path}/data", self.partition_by)
        self._applied.add(name, record.get("note"))


def _create_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    overwrite_mode: str,
    is_arranged: bool = False,
) -> DataFrameWriter:
    """Create an overwrite writer. Rebalancing writes one file per small partition and splits large ones over tasks."""
    if partition_by and not is_arranged:
        rows = rows.hint("rebalance", *partition_by)
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )
