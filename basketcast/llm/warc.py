"""Read and write deduplicated WARC archives, which store a payload once and its duplicates as revisit records.

A capture has a ``page_id``, a ``url``, an ISO 8601 ``fetched_at`` string, and binary ``http_head`` and ``payload``.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketcast.llm import shards
from basketcast.llm.tables import MaterialisedTable
from basketcast.llm.warc_format import Capture, WarcError, format_record, parse_captures
from basketcast.operators.joins import salted_join
from basketcast.runtime import materialise
from basketcast.shipping import ship_package
from basketcast.sources.files import Record

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
GZIP_LEVEL = 6
BATCH_BYTES = 8 << 20

CAPTURE_COLUMNS = ["page_id", "url", "fetched_at", "http_head", "payload"]
_HEADER_FIELDS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "fetched_at": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}
_CONTENT_FIELDS = {"http_head": pa.binary(), "payload": pa.binary()}
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(pages: DataFrame, fetched_at: str = UNKNOWN_DATE) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to captures. The payload is the UTF-8 HTML, or empty if null."""
    payload = coalesce("html", lit("")).cast("binary")
    http_head = format_string(_HTTP_HEADER_TEMPLATE, octet_length(payload)).cast(
        "binary"
    )
    columns = (
        col("page_id").cast("bigint"),
        make_valid_utf8("url"),
        lit(fetched_at),
        http_head,
        payload,
    )
    return pages.select(*columns).toDF(*CAPTURE_COLUMNS)


def write_archives(
    captures: DataFrame, output_dir: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> list[Record]:
    """Write one gzipped record per capture to ``.warc.gz`` files in a new directory, and return the file listing.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    becomes the response and the rest become revisits. Null ids rank lowest, ties go to the latest date and then the
    greatest URL, and duplicates of the response row are also written as responses. Only headers are shuffled to pick
    the response. All WARC headers are regenerated with content-derived ids, so a rerun writes the same records.
    Control characters in URLs are percent-encoded. Empty input produces a directory with no archives.
    """
    defaults = {"fetched_at": UNKNOWN_DATE, "http_head": b"", "payload": b""}
    df = captures.select(*CAPTURE_COLUMNS).withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )
    df = df.withColumn("payload_digest", sha1("payload")).withColumn(
        "record_id", _record_id()
    )

    by_digest = df.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    groups = by_digest.agg(
        _last_capture().alias("original"), count("*").alias("n_captures")
    )
    originals = MaterialisedTable.of(
        groups.where(col("n_captures") > 1).drop("n_captures")
    )

    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    masked_columns = {
        "original": when(is_revisit, col("original")),
        "payload": when(~is_revisit, col("payload")),
    }
    records = originals.join_to_wide(df, ["payload_digest"]).withColumns(masked_columns)
    return shards.write_shards(records, output_dir, ".warc.gz", _write_archive)


def read_records(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Read responses and revisits from all ``.warc`` and ``.warc.gz`` files in a directory, streaming each file.

    The result has the capture columns plus ``record_type``, ``record_id``, ``payload_digest`` (hex SHA-1) and
    ``payload_bytes``. Revisits have a digest but no payload. A corrupt archive fails the job with an error naming it.
    """
    schema = pa.schema(
        _HEADER_FIELDS | _CONTENT_FIELDS if with_content else _HEADER_FIELDS
    )

    def read_files(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in path_batches for path in batch["path"].to_pylist()
        ):
            try:
                with shards.open_stream(path) as stream:
                    yield from _to_record_batches(parse_captures(stream), schema)
            except (WarcError, OSError) as error:
                raise WarcError(f"{path}: {error}") from error

    ship_package(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return archives.select("path").mapInArrow(read_files, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all record headers, joining each revisit to its original response on the payload digest.

    A revisit gets the response's ``payload_bytes``, its page id as ``refers_to`` and its record id as
    ``refers_to_record``. All three are null if ``records`` has no matching response.
    """
    headers = materialise(records.select(*_HEADER_FIELDS))
    is_revisit = col("record_type") == "revisit"
    revisit_digests = MaterialisedTable.of(
        headers.where(is_revisit).select("payload_digest").distinct()
    )
    responses = revisit_digests.join_to(
        headers.where(~is_revisit), ["payload_digest"], "semi"
    ).groupBy("payload_digest")
    originals = MaterialisedTable.of(
        responses.agg(_last_capture("payload_bytes").alias("original"))
    )
    revisits = originals.join_to(headers.where(is_revisit), ["payload_digest"])
    return revisits.unionByName(
        headers.where(~is_revisit), allowMissingColumns=True
    ).select(
        *(name for name in _HEADER_FIELDS if name != "payload_bytes"),
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        col("original.page_id").alias("refers_to"),
        col("original.record_id").alias("refers_to_record"),
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert records to captures, restoring revisit payloads. A revisit with no matching response fails the job.

    Passing the result to ``write_archives`` merges and deduplicates archives from any source.
    """
    revisits = materialise(
        records.where(col("record_type") == "revisit").drop("payload")
    )
    responses = records.where(col("record_type") == "response")
    originals = MaterialisedTable.of(
        revisits.select("payload_digest").distinct()
    ).join_to(responses, ["payload_digest"], "semi")
    restored = salted_join(
        revisits,
        originals.select("payload_digest", "payload").distinct(),
        ["payload_digest"],
    )
    missing_payload_error = raise_error(
        concat_ws(" ", lit("no response holds the payload of the revisit"), "record_id")
    )
    restored = restored.withColumn(
        "payload", coalesce("payload", missing_payload_error)
    )
    return responses.select(*CAPTURE_COLUMNS).union(restored.select(*CAPTURE_COLUMNS))


def _last_capture(*extra_columns: str) -> Column:
    return F.max(struct("page_id", "fetched_at", "url", "record_id", *extra_columns))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for the capture."""
    digest = sha1(to_json(struct("page_id", "url", "fetched_at", "payload_digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], stream: BinaryIO
) -> dict[str, int]:
    n_records = n_responses = 0
    for batch in batches:
        n_records = n_records + len(batch)
        n_responses = n_responses + batch["original"].null_count
        for capture in batch.to_pylist():
            stream.write(gzip.compress(format_record(capture), GZIP_LEVEL, mtime=0))
    return {"n_responses": n_responses, "n_revisits": n_records - n_responses}


def _to_record_batches(
    captures: Iterable[Capture], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for capture in captures:
        pending.append(capture)
        n_bytes += sum(
            len(value) for value in capture.values() if isinstance(value, (str, bytes))
        )
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)
