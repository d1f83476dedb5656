"""Directory listing and small JSON record I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match ``glob``, or an empty list if it does not exist."""
    fs, pattern = _resolve_fs_and_path(spark, f"{folder}/{glob}")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary directory. Only pass directories created by the current run."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_record(spark: SparkSession, path: str, record: Record) -> None:
    """Write a JSON record atomically. Existing records are never overwritten."""
    write_bytes(spark, path, f"{json.dumps(record)}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, target_path = _resolve_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_record(spark: SparkSession, path: str) -> Record:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """A directory of named records that track completed steps for reruns. Also readable with ``spark.read.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def names(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in list_names(self.spark, self.folder, "*.json")
        ]

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self._path(name))

    def read(self, name: str) -> Record:
        return read_record(self.spark, self._path(name))

    def add(self, name: str, record: Record | None = None) -> None:
        write_record(self.spark, self._path(name), record or {})

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.json"


def _resolve_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
