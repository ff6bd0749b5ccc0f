"""Split a compressed archive into byte ranges that tasks can read in parallel, without an index.

Crawlers compress each record as a separate gzip member. A split owns the members that start within it,
and locates the first one by scanning for a gzip header. The tasks on either side of a split boundary
scan from the same offset, so every record is read exactly once.
"""

import io
import zlib
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

_MEMBER_MAGIC = b"\x1f\x8b\x08"
_BUFFER_BYTES = 2**18
_INFLATE_BYTES = 4096
# An archive nested in a payload can appear verbatim in the compressed data, but for at most one
# DEFLATE stored block. A longer run of valid members must therefore belong to the outer file.
_STORED_BLOCK_BYTES = 2**16


class Split(NamedTuple):
    """A byte range of a file, from ``start`` (inclusive) to ``end`` (exclusive)."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


def plan_splits(path: str, file_size: int, split_bytes: int) -> list[Split]:
    """Divide a file into equal splits of about ``split_bytes``.

    Uncompressed archives aren't split, because their payloads could be mistaken for records.
    """
    num_splits = max(1, round(file_size / split_bytes)) if path.endswith(".gz") else 1
    return [
        Split(path, *bounds)
        for bounds in pairwise(
            file_size * i // num_splits for i in range(num_splits + 1)
        )
    ]


def open_split(file: pa.NativeFile, split: Split) -> io.BufferedReader:
    """Open a split's records as a standalone archive. A single gzip stream is read entirely by the first split."""
    file_size = file.size()
    start = split.start and _find_next_record(file, split.start, split.end)
    end = _find_next_record(file, split.end, file_size) if start < split.end else start
    return io.BufferedReader(_FileRangeReader(file, start, end), _BUFFER_BYTES)


def _find_next_record(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first gzip member in ``[start, end)`` that starts a record, or ``end`` if none does."""
    if start < end and file.read_at(len(_MEMBER_MAGIC), 0) == _MEMBER_MAGIC:
        for position in range(start, end, _BUFFER_BYTES):
            chunk = file.read_at(
                min(_BUFFER_BYTES, end - position) + len(_MEMBER_MAGIC) - 1, position
            )
            index = -1
            while (index := chunk.find(_MEMBER_MAGIC, index + 1)) >= 0:
                if _is_record_start(
                    io.BufferedReader(
                        _FileRangeReader(file, position + index, file.size()),
                        _BUFFER_BYTES,
                    )
                ):
                    return position + index
    return end


def _is_record_start(stream: io.BufferedReader) -> bool:
    """Check that the stream starts with a WARC record in valid gzip members that can't be nested in a payload."""
    prefix = b""
    while stream.tell() <= _STORED_BLOCK_BYTES and stream.peek(1):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            try:
                decompressed = decompressor.decompress(
                    data := stream.read(_INFLATE_BYTES)
                )
            except zlib.error:
                return False
            prefix = prefix or decompressed
            if not data or not prefix.startswith(b"WARC/"):
                return False
        stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return True


class _FileRangeReader(io.RawIOBase):
    """A seekable, file-like view of a byte range within a file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._begin = start
        self._size = end - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        data = (
            self._file.read_at(bytes_to_read, self._begin + self._position)
            if bytes_to_read > 0
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
