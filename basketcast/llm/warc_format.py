"""Serialise and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

Capture = dict[str, Any]

# Standard profile URI for a revisit that refers to a payload with the same digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since every record requires a target URI.
UNKNOWN_URL = "urn:x-unknown"

_CONTROL_CHARS = re.compile(r"[\x00-\x1F\x7F]")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when an archive is truncated or corrupt."""


def format_record(capture: Capture) -> bytes:
    """Serialise a capture as a revisit record (no payload) if it has an ``original``, otherwise as a response."""
    original = capture["original"]
    block = capture["http_head"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["fetched_at"],
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["fetched_at"],
        }
    fields |= {
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(capture["payload_digest"])),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {_escape_control_chars(str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)


def parse_captures(stream: BinaryIO) -> Iterator[Capture]:
    """Yield the responses and revisits in an archive, skipping other record types."""
    for fields, block in _iter_records(stream):
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        if _parse_digest(fields.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise WarcError(
                f"the record {fields.get('warc-record-id')} does not match its digest"
            )
        header_terminator = (
            _HEADER_TERMINATOR.search(block) if block.startswith(b"HTTP/") else None
        )
        header_length = header_terminator.end() if header_terminator else 0
        payload = block[header_length:] if record_type == "response" else None
        declared_digest = _parse_digest(fields.get("warc-payload-digest"))
        url = fields.get("warc-target-uri", UNKNOWN_URL)
        yield {
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "page_id": (
                int(fields["warc-page-id"]) if "warc-page-id" in fields else None
            ),
            "url": None if url == UNKNOWN_URL else url,
            "fetched_at": fields.get("warc-date"),
            "payload_digest": (
                declared_digest
                if payload is None
                else hashlib.sha1(payload).hexdigest()
            ),
            "payload_bytes": None if payload is None else len(payload),
            "http_head": block[:header_length],
            "payload": payload,
        }


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {version[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise WarcError(f"the record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _target_uri(url: str | None) -> str:
    return UNKNOWN_URL if url is None else url


def _escape_control_chars(value: str) -> str:
    return _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_digest(header_value: str | None) -> str | None:
    """Convert a base32 or base16 digest field to lowercase hex. Return None if it is missing or not SHA-1."""
    algorithm, _, digest = (header_value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
