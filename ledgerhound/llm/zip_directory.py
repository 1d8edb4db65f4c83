"""Locate and read ZIP members using byte-range reads, without extracting or scanning the archive."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800

_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive. ``start`` and ``size`` give the byte range of its raw, possibly compressed, data."""

    name: str
    method: int
    start: int
    size: int


@dataclass(frozen=True)
class _Record:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not self.is_at(data, offset):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# ZIP record types, each with its signature and a struct format that unpacks only the required fields.
_END = _Record(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _Record(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Record(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _Record(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<26xHH")


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raises ValueError for a corrupt or encrypted file."""
    directory = file.read_at(*_locate_directory(file))
    pos = 0
    while pos < len(directory):
        entry = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_pos,
        ) = entry
        name_start = pos + _DIRECTORY_ENTRY.size
        extra_start = name_start + name_size
        pos = extra_start + extra_size + comment_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, size, header_pos = _apply_zip64_extra(
            (uncompressed_size, size, header_pos),
            directory[extra_start : extra_start + extra_size],
        )
        # The local header has its own name and extra field, whose sizes may differ from the central directory's.
        yield Member(
            name,
            method,
            header_pos + _LOCAL_HEADER.size + sum(_LOCAL_HEADER.read(file, header_pos)),
            size,
        )


def open_range(
    file: pa.NativeFile, start: int, size: int, method: int = STORED
) -> io.BufferedReader:
    """Open a byte range as a stream. A deflated range must cover a whole member and is decompressed on read."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"ZIP compression method {method} is not supported")
    end = start + size
    chunks = (
        file.read_at(min(_READ_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_BYTES)
    )
    return io.BufferedReader(
        _ChunkStream(chunks if method == STORED else _inflate_chunks(chunks))
    )


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _inflate_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail.rfind(_END.signature)
    # The archive comment may also contain the signature, so look for the record whose comment ends at EOF.
    while pos >= 0 and not (
        _END.is_at(tail, pos)
        and pos + _END.size + _END.unpack(tail, pos)[2] == len(tail)
    ):
        pos = tail.rfind(_END.signature, 0, pos)
    if pos < 0:
        raise ValueError("there is no ZIP directory")
    locator_pos = pos - _ZIP64_LOCATOR.size
    if _ZIP64_LOCATOR.is_at(tail, locator_pos):
        return _ZIP64_END.read(file, *_ZIP64_LOCATOR.unpack(tail, locator_pos))
    return _END.unpack(tail, pos)[:2]


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace overflowed 32-bit values with those in the ZIP64 extra field, which stores only the overflowed ones."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + size :]
    return values
