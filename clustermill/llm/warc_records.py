"""Low-level reading and writing of WARC files (ISO 28500), with lazy loading of record blocks.

Files are uncompressed or gzipped, usually with one gzip member per record. An unread block is
skipped with a seek if the file is uncompressed, or if its member stores its own length in the gzip
extra field ``sl``, as members written here do. Otherwise it is decompressed in chunks and dropped.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

VERSION = b"WARC/1.1"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

# A gzip header whose only extra field, ``sl``, holds the compressed and uncompressed member sizes.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SIZED_GZIP_PATTERN = re.compile(
    rb"\x1f\x8b\x08\x04.{6}\x0c\x00sl\x08\x00(.{4})", re.DOTALL
)

_CHUNK_BYTES = 1 << 16
_HEADER_BYTES = 1 << 10
_MAX_LINE_BYTES = 1 << 26


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains something other than WARC records."""


class Record:
    """A WARC record with ``headers`` keyed by lowercase name and a lazily read block.

    ``offset`` is the file position from which the record can be read, or None if the record starts
    in the middle of a gzip member.
    """

    def __init__(self, stream: BinaryIO | _GzipStream, offset: int | None):
        self._stream, self.offset = stream, offset
        self.headers = parse_fields(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        self.unread = int(self.headers["content-length"])

    def read_http_head(self) -> tuple[str, dict[str, str]]:
        """Read the start line and header fields of the HTTP message in the block."""
        lines = iter(self._read_line, b"")
        return next(lines, b"").decode("latin-1").strip(), parse_fields(lines)

    def read_rest(self) -> bytes:
        """Read the remainder of the block."""
        chunks = []
        while self.unread:
            chunks.append(self._stream.read(min(self.unread, _MAX_LINE_BYTES)))
            if not chunks[-1]:
                raise CorruptArchiveError("the file ends within a record")
            self.unread -= len(chunks[-1])
        return b"".join(chunks)

    def _read_line(self) -> bytes:
        line = self._stream.readline(min(self.unread, _MAX_LINE_BYTES))
        self.unread -= len(line)
        return line


def read_records(
    file: BinaryIO, start: int = 0, end: int | None = None
) -> Iterator[Record]:
    """Yield the records of a seekable file. Each is readable only until the iterator advances.

    ``start`` (inclusive) and ``end`` (exclusive) are record offsets. Raises ``ValueError`` if no
    record starts at ``end``. When ranges cover a file, each therefore validates the start of the
    next, so an archive nested in a payload cannot be mistaken for top-level records.
    """
    is_gzip = file.read(2) == _GZIP_MAGIC
    size = file.seek(0, io.SEEK_END)
    file.seek(min(start, size))
    stream = _GzipStream(file, size) if is_gzip else file
    while line := stream.readline(_HEADER_BYTES):
        if line.isspace():
            continue
        offset = stream.offset_of(line) if is_gzip else file.tell() - len(line)
        if end is not None and offset is not None and offset >= end:
            if offset == end:
                return
            break
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        yield (record := Record(stream, offset))
        if is_gzip:
            stream.skip(record.unread)
        elif record.unread > size - file.tell():
            raise CorruptArchiveError("the file ends within a record")
        else:
            file.seek(record.unread, io.SEEK_CUR)
    if end is not None:
        raise ValueError(
            f"no record starts at byte {end}; the file has changed since it was cut"
        )


def parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields up to the first empty line, joining folded lines and repeated fields."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name is not None:
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def format_fields(start_line: bytes, fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize a header section, omitting nulls and percent-encoding line breaks in fields."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return b"\r\n".join([start_line, *escaped, b"", b""])


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete record, adding the ``Content-Length`` of its block."""
    return (
        format_fields(VERSION, [*fields, ("Content-Length", len(block))])
        + block
        + b"\r\n\r\n"
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length, so readers can skip it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II", len(_SIZED_GZIP_HEADER) + 8 + len(deflated) + 8, len(record)
    )
    return (
        _SIZED_GZIP_HEADER
        + lengths
        + deflated
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def decode_body(body: bytes, http_headers: dict[str, str], max_bytes: int) -> bytes:
    """Decode an HTTP body's chunked transfer encoding and gzip or deflate content encoding.

    An encoding is left in place if it is malformed or would decompress to over ``max_bytes``.
    """
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if http_headers.get("content-encoding", "").lower() not in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        return body
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(body, max_bytes)
    except zlib.error:
        return body
    return decompressed if decompressor.eof else body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})\s*(;.*)?\n", stream.readline()
    ):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(size))
        stream.readline()
    return body


class _GzipStream:
    """Reads a multi-member gzip file as a single stream, decompressing on demand."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._ready = bytearray()
        self._input = b""
        self._member_start = 0
        self._inflater = None
        self._member_end = None
        self._n_inflated = 0

    def readline(self, limit: int) -> bytes:
        search_start = 0
        while not (end := self._ready.find(b"\n", search_start, limit) + 1):
            search_start = len(self._ready)
            if search_start >= limit or not self._inflate(_HEADER_BYTES):
                return self._take(limit)
        return self._take(end)

    def offset_of(self, line: bytes) -> int | None:
        """Return the member's file offset if the line just read is its first line, else None."""
        return (
            self._member_start
            if self._n_inflated - len(self._ready) == len(line)
            else None
        )

    def read(self, n_bytes: int) -> bytes:
        while len(self._ready) < n_bytes and self._inflate(n_bytes - len(self._ready)):
            pass
        return self._take(n_bytes)

    def skip(self, n_bytes: int) -> None:
        if n_bytes > len(self._ready) and self._leave_member(
            n_bytes - len(self._ready)
        ):
            return
        while n_bytes:
            if not (chunk := self.read(min(n_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("the file ends within a record")
            n_bytes -= len(chunk)

    def _leave_member(self, n_bytes: int) -> bool:
        """Seek to the next member if the gzip trailer confirms that the record ends this one."""
        if self._member_end is None or not 4 <= self._member_end <= self._size:
            return False
        position = self._file.tell()
        self._file.seek(self._member_end - 4)
        if (
            int.from_bytes(self._file.read(4), "little")
            != self._n_inflated + n_bytes + 4
        ):
            self._file.seek(position)
            return False
        self._ready, self._input, self._inflater = bytearray(), b"", None
        return True

    def _take(self, n_bytes: int) -> bytes:
        data = bytes(self._ready[:n_bytes])
        del self._ready[:n_bytes]
        return data

    def _inflate(self, n_bytes: int) -> bool:
        """Decompress up to ``n_bytes`` more bytes into the buffer. Return False at EOF."""
        if len(self._input) < _HEADER_BYTES:
            self._input += self._file.read(
                min(max(n_bytes, _HEADER_BYTES), _CHUNK_BYTES)
            )
        if not self._input:
            if self._inflater:
                raise CorruptArchiveError("the file ends within a gzip member")
            return False
        if not self._inflater:
            start = self._file.tell() - len(self._input)
            size_match = _SIZED_GZIP_PATTERN.match(self._input)
            self._member_start = start
            self._member_end = (
                start + int.from_bytes(size_match[1], "little") if size_match else None
            )
            self._inflater, self._n_inflated = zlib.decompressobj(_GZIP_WINDOW), 0
        try:
            decompressed = self._inflater.decompress(self._input, n_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        self._ready += decompressed
        self._n_inflated += len(decompressed)
        self._input = self._inflater.unconsumed_tail
        if self._inflater.eof:
            self._input, self._inflater = self._inflater.unused_data, None
        return True
