"""Encode and parse WARC records: uncompressed, as a single gzip stream, or as one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# Prefix of a gzip header whose "ML" extra field holds the member's remaining length. Other readers
# ignore the field; this one uses it to skip a record after decompressing only its headers.
_SIZED_HEADER = (
    _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"ML", 8)
)
_MEMBER_LENGTH = struct.Struct("<Q")
_GZIP_TRAILER = struct.Struct("<II")
_HEADER_BYTES = 512
_MAX_LINE_BYTES = 2**24

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt or not a WARC file."""


@dataclass(frozen=True)
class Record:
    """A record's headers, keyed by lowercase name, and a lazy block reader valid until the next record is read."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def payload_digest(payload: bytes) -> str:
    """Compute the ``WARC-Payload-Digest`` header value."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in the other headers."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line) for line in lines
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length in the header."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + _GZIP_TRAILER.pack(
        zlib.crc32(record), len(record) % 2**32
    )
    return _SIZED_HEADER + _MEMBER_LENGTH.pack(len(body)) + body


def split_block(content_type: str | None, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers (None if it isn't an HTTP message) and its raw payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    headers, *payload = _END_OF_HTTP_HEADERS.split(block, maxsplit=1)
    return headers.decode(errors="replace"), b"".join(payload)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file. Blocks are skipped unless ``read_block`` is called."""
    position = 0
    while (prefix := file.read(len(_SIZED_HEADER))) == _SIZED_HEADER:
        (length,) = _MEMBER_LENGTH.unpack(_read_exactly(file, _MEMBER_LENGTH.size))
        yield _parse_gzip_member(_read_exactly(file, length))
        position += len(prefix) + _MEMBER_LENGTH.size + length
    file.seek(position)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while headers := _read_headers(stream):
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield Record(headers, partial(_read_exactly, stream, length))
        stream.seek(block_end)
        if stream.readline(len(BLANK_LINE)) not in (b"\r\n", b"\n"):
            raise MalformedArchiveError("a record doesn't end where its length says")


def _parse_gzip_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    prefix = decompressor.decompress(member, _HEADER_BYTES)
    while BLANK_LINE not in prefix:
        if not (
            chunk := decompressor.decompress(decompressor.unconsumed_tail, len(prefix))
        ):
            raise MalformedArchiveError("a record's headers don't end")
        prefix += chunk
    block_start = prefix.index(BLANK_LINE) + len(BLANK_LINE)

    def read_block() -> bytes:
        record = prefix + decompressor.decompress(decompressor.unconsumed_tail)
        if (
            _GZIP_TRAILER.pack(zlib.crc32(record), len(record) % 2**32)
            != member[-_GZIP_TRAILER.size :]
        ):
            raise MalformedArchiveError("a record doesn't match its checksum")
        return record[block_start : -len(BLANK_LINE)]

    return Record(_read_headers(io.BytesIO(prefix)), read_block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, or return an empty dict at EOF. Repeated headers are joined with commas."""
    while (version := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not version:
        return {}
    if not version.startswith(b"WARC/"):
        raise MalformedArchiveError(f"a record starts with {version[:20]!r}")
    headers, name = {}, ""
    while line := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.lstrip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError("a record has no length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(data := stream.read(length)) != length:
        raise MalformedArchiveError("a record is cut off")
    return data
