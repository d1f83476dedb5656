"""Sharded binary output, one file per task, for formats that Spark has no writer for.

Tasks stream through PyArrow file systems, which support mounted directories, HDFS and common object stores.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from basketcast.llm.memory import release_unused, small_arrow_batches
from basketcast.shipping import ship_package
from basketcast.sources import files
from basketcast.sources.files import Record

_MANIFEST_FILE = "_manifest.json"

ShardWriter = Callable[[Iterator[pa.RecordBatch], BinaryIO], dict[str, int]]


def write_shards(
    df: DataFrame, output_dir: str, suffix: str, writer: ShardWriter
) -> list[Record]:
    """Write each non-empty partition to a shard, and return the shard names with the counts from ``writer``.

    ``output_dir`` must be new or empty. Each shard is written to a hidden temporary file and then renamed after its
    partition, so a retried task overwrites only its own output. The manifest is written last as a success marker.
    """
    spark = df.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"the output folder is not empty: {output_dir}")
    output_uri = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_system, path = _resolve_filesystem(output_uri)
        name = f"part-{TaskContext.get().partitionId():07d}{suffix}"
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        file_system.create_dir(path)
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            counts = writer(itertools.chain([first_batch], batches), stream)
        file_system.move(temp_path, f"{path}/{name}")
        release_unused()
        yield pa.record_batch(
            {
                "name": [name],
                "counts": pa.array([counts], pa.map_(pa.string(), pa.int64())),
            }
        )

    ship_package(spark)
    with small_arrow_batches(spark):
        results = df.mapInArrow(
            write_partition, "name string, counts map<string, bigint>"
        ).collect()
    shards = [
        {"name": name} | counts
        for name, counts in sorted(results, key=lambda shard: shard.name)
    ]
    files.write_record(spark, f"{output_dir}/{_MANIFEST_FILE}", {"shards": shards})
    return shards


def read_manifest(spark: SparkSession, input_dir: str) -> list[Record]:
    """Read the shard records saved by ``write_shards``, in partition order."""
    return files.read_record(spark, f"{input_dir}/{_MANIFEST_FILE}")["shards"]


def open_stream(uri: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_stream(path), 1 << 20)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
