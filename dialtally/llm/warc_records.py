"""Write and parse WARC records (ISO 28500), reading headers eagerly and content blocks lazily.

Each record is written as a separate gzip member, as is conventional. The gzip header also stores
the member's length in an extra field, which other readers ignore. This reader uses it to skip
records without decompressing them. It also supports uncompressed and standard gzip archives.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A gzip header up to the value of its only extra field, "ML": the 8-byte member length.
_MEMBER_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0ML\x08\0"
_MEMBER_HEADER = struct.Struct(f"<{len(_MEMBER_START)}sQ")
_MEMBER_TRAILER = struct.Struct("<II")
_RAW_DEFLATE = -15
_HEADER_READ_BYTES = 512
_MAX_LINE_BYTES = 2**26
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A record with headers keyed by lower-case name. Read its block before the next record."""

    fields: dict[str, str]
    read_block: Callable[[], bytes]

    def read_parts(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP head (``None`` if the block is not HTTP) and the raw payload."""
        block = self.read_block()
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_head, *payload = _BLANK_LINE.split(block, maxsplit=1)
        return http_head, b"".join(payload)


def compress_record(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member, omitting null fields. Values must have no line breaks."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    record = header.encode() + block + b"\r\n\r\n"
    body = zlib.compress(record, level, _RAW_DEFLATE)
    size = _MEMBER_HEADER.size + len(body) + _MEMBER_TRAILER.size
    trailer = _MEMBER_TRAILER.pack(zlib.crc32(record), len(record) % 2**32)
    return _MEMBER_HEADER.pack(_MEMBER_START, size) + body + trailer


def read_records(source: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records in a byte range. Partial file reads require length-prefixed members.

    Raises ``ValueError``, ``EOFError``, ``BadGzipFile`` or ``zlib.error`` on a corrupt archive.
    """
    while start < stop:
        source.seek(start)
        header = source.read(_MEMBER_HEADER.size)
        if len(header) < _MEMBER_HEADER.size or not header.startswith(_MEMBER_START):
            source.seek(start)
            is_gzip = header.startswith(_MEMBER_START[:2])
            yield from _read_stream(
                gzip.GzipFile(fileobj=source, mode="rb") if is_gzip else source
            )
            return
        _, size = _MEMBER_HEADER.unpack(header)
        if not _MEMBER_HEADER.size < size <= stop - start:
            raise EOFError("a record is cut off")
        yield _read_member(source, header, size - len(header))
        start += size


def _read_member(source: BinaryIO, header: bytes, remaining_bytes: int) -> Record:
    """Decompress enough of a member to parse the record's headers, and the rest on demand."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    decompressed = decompressor.decompress(header)
    read_size = _HEADER_READ_BYTES
    while b"\r\n\r\n" not in decompressed and remaining_bytes:
        read_size = min(read_size, remaining_bytes)
        decompressed += decompressor.decompress(source.read(read_size))
        remaining_bytes, read_size = remaining_bytes - read_size, 2 * read_size
    buffer = io.BytesIO(decompressed)
    fields = _read_fields(buffer)

    def read_block() -> bytes:
        data = buffer.read() + decompressor.decompress(source.read(remaining_bytes))
        return _take_exact_bytes(data, int(fields["content-length"]))

    return Record(fields, read_block)


def _read_stream(stream: BinaryIO) -> Iterator[Record]:
    while fields := _read_fields(stream):
        length, start = int(fields["content-length"]), stream.tell()
        yield Record(
            fields, lambda length=length: _take_exact_bytes(stream.read(length), length)
        )
        stream.seek(start + length)
        if not stream.readline(2).isspace():
            raise EOFError("a record does not end where its length says")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, joining repeated ones with commas. Returns {} at EOF."""
    lines = iter(lambda: stream.readline(_MAX_LINE_BYTES).decode(errors="replace"), "")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith("WARC/"):
        raise ValueError("expected the start of a WARC record")
    fields, name = {}, None
    for line in lines:
        if line in ("\r\n", "\n"):
            break
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return fields


def _take_exact_bytes(data: bytes, length: int) -> bytes:
    if len(data) < length:
        raise EOFError("a record is cut off")
    return data[:length]
