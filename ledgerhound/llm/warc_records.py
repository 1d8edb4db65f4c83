"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# The standard profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_capture_record(
    fields: Mapping[str, object], payload_size: int, payload: bytes | None
) -> bytes:
    """Build a response record for an HTML payload, or a revisit record if it is None. Omit fields set to None."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}\r\n\r\n"
    block = http_head.encode() + (payload or b"")
    header = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if payload is None else None,
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its payload.

    Raises ValueError for a malformed or truncated record.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record does not start where one should")
        fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no length")
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("a WARC record is cut short")
        yield fields, (
            _http_body(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name in fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _http_body(message: bytes) -> bytes:
    """Return the body with chunked transfer encoding removed. Content encoding is part of the payload and is kept."""
    stream = io.BytesIO(message)
    stream.readline()
    is_chunked = "chunked" in _read_fields(stream).get("transfer-encoding", "").lower()
    body = message[stream.tell() :]
    chunks = []
    try:
        while is_chunked and (size := int(stream.readline().partition(b";")[0], 16)):
            chunks.append(stream.read(size))
            stream.readline()
    except ValueError:
        # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks) if is_chunked else body
