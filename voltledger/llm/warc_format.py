"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from voltledger.tasks import register_pickle_by_value

_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")

register_pickle_by_value(__name__)


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and escaping control characters in field values."""
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in (fields | {"Content-Length": len(block)}).items()
        if value is not None
    ]
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's fields and block, skipping any data between records.

    The block is None if it is truncated or its Content-Length is missing or invalid.
    """
    while line := stream.readline(_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline(_LINE_BYTES)).strip():
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = parse_non_negative_int(fields.get("content-length"))
        yield fields, None if length is None else _read_exactly(stream, length)


def parse_fields(headers: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining folded and repeated headers."""
    fields = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", headers.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_non_negative_int(text: str | None) -> int | None:
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def encode_chunked(body: bytes, chunk_bytes: int) -> bytes:
    """Encode a body with HTTP chunked transfer encoding."""
    chunks = (
        body[start : start + chunk_bytes] for start in range(0, len(body), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(encoded: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(encoded, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if end > len(encoded) or not (line_end := _LINE_END.match(encoded, end)):
            break
        chunks.append(encoded[size_line.end() : end])
        offset = line_end.end()
    return None


def extract_http_body(block: bytes) -> tuple[bytes, bool]:
    """Return the raw body of an HTTP message and whether it is chunked."""
    headers, *body = _HEAD_END.split(block, maxsplit=1)
    transfer_encoding = parse_fields(headers.partition(b"\n")[2]).get(
        "transfer-encoding", ""
    )
    return b"".join(body), transfer_encoding.lower().endswith("chunked")


def _read_exactly(stream: BinaryIO, length: int) -> bytes | None:
    """Read ``length`` bytes, or return None if the stream ends first.

    Reads incrementally so that a corrupt length cannot allocate more memory than the file needs.
    """
    parts = []
    while length and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    return None if length else b"".join(parts)
