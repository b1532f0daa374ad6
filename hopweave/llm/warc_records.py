"""Serialisation and parsing of WARC 1.1 records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import IO, Any
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# An extension header that stores the id of the record's source row.
PAGE_FIELD = "WARC-Page-ID"

Record = dict[str, Any]


class DamagedArchiveError(ValueError):
    """Raised when a WARC file is malformed or does not match its headers or manifest."""


def build_capture_member(page: Record, duplicate_index: int, level: int) -> bytes:
    """Serialise a page as a response record, or as a revisit record if it has an ``original``.

    ``duplicate_index`` gives identical rows distinct record ids.
    """
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_capture_id(page, page["digest"], duplicate_index),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target(page),
        PAGE_FIELD: page["page_id"],
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_capture_id(original, page["digest"], 0),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": original["date"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return _build_gzip_member(
        fields, http_header.encode() + (b"" if original else page["payload"]), level
    )


def build_warcinfo_member(file_name: str, first_page: Record, level: int) -> bytes:
    """Serialise the ``warcinfo`` record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            file_name, first_page["page_id"], first_page["digest"]
        ),
        "WARC-Date": first_page["date"],
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: hopweave\r\nformat: WARC File Format 1.1\r\n", level
    )


def read_captures(compressed: IO[bytes]) -> Iterator[Record]:
    """Yield the response and revisit records of a file, verifying their digests."""
    stream = gzip.GzipFile(fileobj=compressed, mode="rb")
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise DamagedArchiveError(f"a record begins with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise DamagedArchiveError(f"record {fields['warc-record-id']} is cut short")
        _verify_digest(block, fields, "warc-block-digest")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, block)


def _parse_capture(fields: dict[str, str], block: bytes) -> Record:
    if fields["warc-type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        digest = _verify_digest(payload, fields, "warc-payload-digest")
    else:
        payload = None
        digest = _parse_header_digest(fields, "warc-payload-digest")
    page_id = fields.get(PAGE_FIELD.lower())
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest and digest.hex(),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _build_gzip_member(fields: Record, block: bytes, level: int) -> bytes:
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = len(block)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", level, mtime=0
    )


def _make_capture_id(page: Record, digest: bytes, duplicate_index: int) -> str:
    return _make_record_id(
        page["page_id"], page["url"], page["date"], digest, duplicate_index
    )


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target(page: Record) -> str:
    """Return the target URI, percent-encoded so that it cannot terminate a header line."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_header_digest(fields: dict[str, str], name: str) -> bytes | None:
    algorithm, _, value = fields.get(name, "").partition(":")
    if algorithm != "sha1":
        return None
    return bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value)


def _verify_digest(data: bytes, fields: dict[str, str], name: str) -> bytes:
    digest = hashlib.sha1(data).digest()
    if _parse_header_digest(fields, name) not in (None, digest):
        raise DamagedArchiveError(
            f"record {fields['warc-record-id']} does not match its {name}"
        )
    return digest
