import gzip
import hashlib
import io
import zlib

import pytest

from basketcast.llm import jobs, jobs_sql, warc
from basketcast.llm.warc_format import WarcError, parse_captures
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql, with_conflicting_columns

# Synthetic page content that mimics a WARC record boundary.
TEXT_WITH_EMBEDDED_HEADERS = (
    "HTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 30
)
PAGES = [
    *((n, f"http://hot.example/{n}", "é" * 500) for n in range(100, 160)),
    (1, "http://a.example/", "x" * 999),
    (2, "http://b.example/", "x" * 999),
    (3, None, None),
    (4, "", ""),
    (5, "http://c.example/ü\r\nWARC-Type: revisit", TEXT_WITH_EMBEDDED_HEADERS),
    (6, None, TEXT_WITH_EMBEDDED_HEADERS),
    (6, None, TEXT_WITH_EMBEDDED_HEADERS),
    (None, "http://d.example/", TEXT_WITH_EMBEDDED_HEADERS),
    (-7, "http://e.example/", "long " * 2_000_000),
    (None, "http://f.example/", "alone " * 300),
]


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize("plan", ["spark", "large_tables"])
def test_job_matches_reference_sql(spark, pages, tmp_path, request, plan):
    request.getfixturevalue(plan)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    records = jobs.archive_pages(spark, str(tmp_path)).toArrow()
    assert_same_rows(records, run_sql(jobs_sql.PAGE_RECORDS, tmp_path, "pages"))
    assert records["record_type"].to_pylist().count("revisit") == 61


def test_archives_round_trip_with_deduplicated_payloads_and_one_gzip_member_per_record(
    spark, pages, tmp_path
):
    archive_dir = tmp_path / "my archives"
    captures_df = warc.pages_to_captures(pages, "2025-01-02T03:04:05Z")
    manifest = warc.write_archives(captures_df, str(archive_dir))
    members = []
    for shard in manifest:
        remaining = (archive_dir / shard["name"]).read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert (
        len(members)
        == len(PAGES)
        == sum(shard["n_responses"] + shard["n_revisits"] for shard in manifest)
    )
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum("é".encode() * 500 in member for member in members) == 1
    assert (
        sum(
            b"WARC-Refers-To-Target-URI: http://hot.example/159\r\n" in member
            for member in members
        )
        == 59
    )

    restored_df = warc.restore_captures(warc.read_records(spark, str(archive_dir)))
    assert_same_rows(
        restored_df,
        captures_df.replace(PAGES[64][1], "http://c.example/ü%0D%0AWARC-Type: revisit"),
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(captures_df, str(archive_dir))


def make_third_party_record(record_type, url, block):
    """Build a synthetic WARC record as a third-party crawler might format it."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI:\r\n {url}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_third_party_archives_are_merged_and_deduplicated(spark, tmp_path):
    payload = bytes(range(256)) * 4
    response = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + payload
    request = make_third_party_record("request", "a", b"GET /")
    (tmp_path / "a.warc").write_bytes(
        request + make_third_party_record("response", "a", response)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_third_party_record("response", "b", response))
    )
    warc.write_archives(
        warc.restore_captures(warc.read_records(spark, str(tmp_path))),
        str(tmp_path / "merged"),
    )
    records = (
        warc.resolve_revisits(warc.read_records(spark, str(tmp_path / "merged")))
        .orderBy("url")
        .collect()
    )
    assert [(row.url, row.record_type) for row in records] == [
        ("a", "revisit"),
        ("b", "response"),
    ]
    assert records[0].refers_to_record == records[1].record_id
    assert {(row.payload_bytes, row.payload_digest) for row in records} == {
        (1024, hashlib.sha1(payload).hexdigest())
    }


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        make_third_party_record("response", "a", b"0123456789")[:-9],
        b"WARC/1.1\r\nWARC-Type: resp",
        b"<html>",
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Block-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 1\r\n\r\nx",
    ],
)
def test_corrupt_archive_raises_warc_error(content):
    with pytest.raises(WarcError):
        list(parse_captures(io.BytesIO(content)))
