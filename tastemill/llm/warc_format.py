"""Encoding and decoding of WARC 1.1 (ISO 28500) records for HTTP responses and revisits."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator, Mapping
from typing import Any
from urllib.parse import quote

# Terminates a WARC header, an HTTP header and a whole record.
BLANK_LINE = b"\r\n\r\n"

# Maps each column to its WARC header field. The page ID is an extension field.
_HEADER_FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_CHARS_RE = re.compile(r"[\x00-\x20\x7F]")
_LINE_FOLDING_RE = re.compile(r"\r\n[ \t]+")
_SHA1_DIGEST_RE = re.compile(r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", re.IGNORECASE)
_GZIP_LEVEL, _GZIP_FRAME = 4, 31


def encode_record(record: Mapping[str, Any]) -> bytes:
    """Encode a row as a record, percent-encoding spaces and control characters in header fields."""
    fields = {
        field: _UNSAFE_CHARS_RE.sub(lambda match: quote(match[0]), str(record[column]))
        for column, field in _HEADER_FIELD_NAMES.items()
        if record[column] is not None
    }
    if record["payload_digest"]:
        digest = b32encode(bytes.fromhex(record["payload_digest"])).decode()
        fields["WARC-Payload-Digest"] = f"sha1:{digest}"
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["Content-Type"] = "application/http; msgtype=response"
    return _serialize_record(
        fields, (record["http_head"] or b"") + (record["payload"] or b"")
    )


def build_warcinfo_record(first_row: Mapping[str, Any]) -> bytes:
    """Build a file's leading ``warcinfo`` record from its first row."""
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, first_row["record_id"])
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{record_uuid.urn}>",
        "WARC-Date": first_row["date"],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tastemill\r\nformat: WARC File Format 1.1\r\n"
    )


def compress_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member, so that readers can seek to it.

    The result always ends in a zero byte. A member's last byte is the most significant byte of the
    uncompressed length, so for records of 16 MB or more an empty member is appended to supply it.
    """
    member = zlib.compress(record, _GZIP_LEVEL, _GZIP_FRAME)
    return member + zlib.compress(b"", wbits=_GZIP_FRAME) if member[-1] else member


def decode_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Yield the responses and revisits in one file's bytes, buffering one record at a time."""
    for fields, block in _iter_raw_records(iter(chunks)):
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELD_NAMES.items()
        }
        if record["record_type"] not in ("response", "revisit"):
            continue
        head, separator, payload = block.partition(BLANK_LINE)
        head, payload = (
            (head + separator, payload) if block.startswith(b"HTTP/") else (b"", block)
        )
        page_id = record["page_id"] or ""
        record["page_id"] = (
            int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None
        )
        if record["record_type"] == "response":
            digest = hashlib.sha1(payload).hexdigest()
            record |= {"payload": payload, "payload_bytes": len(payload)}
        else:
            digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
        yield record | {"http_head": head, "payload_digest": digest}


def _serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _iter_raw_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    The block is delimited only by ``Content-Length``.
    """
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None and (end := buffer.find(BLANK_LINE)) >= 0:
                fields = _parse_header_fields(
                    buffer[:end].decode(errors="replace").lstrip("\r\n")
                )
            elif fields and (end := int(fields["content-length"])) + 4 <= len(buffer):
                if not buffer.startswith(BLANK_LINE, end):
                    raise ValueError(
                        f"{fields.get('warc-record-id')} has a wrong length"
                    )
                yield fields, bytes(buffer[:end])
                fields = None
            else:
                break
            del buffer[: end + len(BLANK_LINE)]
    if fields or buffer.strip():
        raise ValueError("the last record is cut off")


def _parse_header_fields(header: str) -> dict[str, str] | None:
    """Parse a header. Return None for the extra blank lines some writers put between records."""
    if not header:
        return None
    version, *lines = _LINE_FOLDING_RE.sub(" ", header).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no record begins at {header[:40]!r}")
    return fields


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    match = _SHA1_DIGEST_RE.fullmatch(labelled_digest)
    return match and (match[1] or b32decode(match[2], casefold=True).hex()).lower()
