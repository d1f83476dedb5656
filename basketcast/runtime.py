"""Spark session utilities for shared storage, checkpointing, partition sizing and literals."""

from __future__ import annotations

import json
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, xxhash64

from basketcast.sources.files import remove_temp_dir

DEFAULT_SEED = 42
ROWS_PER_TASK = 4_000_000
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. Job results do not depend on these settings."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("basketcast").config(
        map=default_conf | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="basketcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(path).rstrip("/")
        if path
        else f"{get_checkpoint_dir(spark)}/basketcast/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    temp_dir = resolve_output_dir(spark)
    try:
        yield temp_dir
    finally:
        remove_temp_dir(spark, temp_dir)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is cheap to reuse and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def compute_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks to use for ``n_rows`` rows, no fewer than the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Repartition before a fan-out, since Spark would otherwise size partitions by the smaller input.

    The keys are hashed first so that Spark cannot reuse an earlier shuffle on the same keys and coalesce it.
    Rows are sorted within partitions so that seeded training is reproducible.
    """
    return df.repartition(n_partitions, xxhash64(*keys)).sortWithinPartitions(*keys)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dictionary; ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_df(
    spark: SparkSession, records: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting Python workers. ``schema`` is a DDL column list."""
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(list(records), f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each one's label."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item in a thread pool so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
