"""Distribute this package to the Python workers of clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from basketcast.runtime import resolve_output_dir
from basketcast.sources.files import qualify_path, write_bytes

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "basketcast-sources.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources to the executors once per session. A package run from an archive is already distributed."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = f"{resolve_output_dir(spark)}/{_ARCHIVE_NAME}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, archive_path))
