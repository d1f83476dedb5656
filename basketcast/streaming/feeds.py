"""File stream sources and streaming query execution."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from basketcast.runtime import run_concurrently, union_all
from basketcast.sources import files, schemas
from basketcast.sources.inputs import DataFolder
from basketcast.sources.names import BATCH_FILE

_BATCH_TABLE = "purchase_batches.parquet"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Receives a micro-batch and its ID. The same micro-batch may be replayed after a restart.
MicroBatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for new files in a data directory.

    By default a job processes the files added since its last run and stops. Set ``every`` to a trigger interval
    such as ``"1 minute"`` to keep it running. ``files_per_step`` limits the number of files per micro-batch.
    """

    data: DataFolder
    every: str | None = None
    files_per_step: int | None = None

    def __post_init__(self) -> None:
        if not files.exists(self.data.spark, self.data.path):
            raise schemas.InputError(f"the data folder is missing: {self.data.path}")

    def on_deliveries(self, handler: MicroBatchHandler, job_dir: str) -> None:
        """Process new ``purchase_batches`` part files and standalone batch files, as in ``DataFolder.deliveries``.

        The stream carries only file paths. Each delivery is then read with its own schema, since its dates may be
        timestamps or epoch milliseconds. Unrecognised files may be partially written and are never opened.
        """
        reader = self._reader(_BINARY_FILE_SCHEMA).format("binaryFile")
        paths_df = reader.load(
            f"{self.data.path}/{{{_BATCH_TABLE},{BATCH_FILE.glob}}}"
        ).select("path")
        self._run(
            paths_df,
            lambda df, epoch_id: handler(
                self._lines([row.path for row in df.collect()]), epoch_id
            ),
            job_dir,
        )

    def on_batches(self, handler: MicroBatchHandler, job_dir: str) -> None:
        """Like ``on_deliveries``, but keep only rows from batch files and add their ``batch_no``."""
        self.on_deliveries(
            lambda lines_df, epoch_id: handler(BATCH_FILE.numbered(lines_df), epoch_id),
            job_dir,
        )

    def on_requests(self, handler: MicroBatchHandler, job_dir: str) -> None:
        # Unlike a plain path, a glob can refer to a single file or to a path that does not exist yet.
        log_glob = f"{self.data.path}/{{service_requests.parquet}}"
        self._run(
            self._reader(schemas.to_ddl(schemas.SERVICE_REQUESTS)).parquet(log_glob),
            handler,
            job_dir,
        )

    def _lines(self, paths: list[str]) -> DataFrame:
        spark = self.data.spark
        paths_by_name = defaultdict(list)
        root = files.qualify_path(spark, self.data.path)
        for path in paths:
            paths_by_name[
                files.qualify_path(spark, path).removeprefix(root).split("/")[1]
            ].append(path)

        def read_delivery(name: str) -> DataFrame:
            lines_df = spark.read.parquet(*paths_by_name[name])
            lines_df = (
                lines_df
                if name == _BATCH_TABLE
                else lines_df.withColumn("file_name", lit(name))
            )
            return schemas.enforce_schema(lines_df, schemas.DELIVERIES, name).select(
                *schemas.DELIVERIES
            )

        names = [
            name
            for name in paths_by_name
            if name == _BATCH_TABLE or BATCH_FILE.parse(name) is not None
        ]
        return union_all(
            [
                schemas.create_empty_df(spark, schemas.DELIVERIES),
                *run_concurrently(spark, read_delivery, names),
            ]
        )

    def _run(
        self, stream_df: DataFrame, handler: MicroBatchHandler, job_dir: str
    ) -> None:
        """Run the streaming query with its checkpoint in ``job_dir``, next to its output tables."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handler).option(
            "checkpointLocation", f"{job_dir}/checkpoint"
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, schema: str) -> DataStreamReader:
        # The default maxFileAge would skip files modified more than a week before the newest one.
        reader = self.data.spark.readStream.schema(schema).option(
            "maxFileAge", "36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_step)
            if self.files_per_step
            else reader
        )
