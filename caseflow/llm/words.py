"""Vectorized word tokenization and n-gram hashing of text batches, using NumPy within a task.

A word is a sequence of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20
WHITE_SPACE = b" \t\n\v\f\r"

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def batch_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of about ``SLICE_BYTES`` of text each. A single text is never split, even if larger."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, delimited by ``offsets`` (in elements, not bytes)."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def byte_set(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values whose high bits are uniformly distributed."""
    return ids.astype(np.uint64) * _HASH_MULTIPLIER


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


@dataclass(frozen=True)
class NGrams:
    """Word n-grams in text order, each with a 64-bit hash, its text's row index and its first word's position."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace. Nulls are treated as empty."""
        return cls.of_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_empty = codes == encoded.dictionary.index("").as_py()
        offsets = token_lists.offsets.to_numpy()
        return cls(
            encoded.dictionary,
            codes[~is_empty],
            offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_byte_strings(self.distinct)), np.uint64
        )[self.codes]

    def grams(self, size: int, short_texts: bool = False) -> NGrams:
        """Return all n-grams of ``size`` words. With ``short_texts``, a shorter non-empty text yields one n-gram."""
        word_hashes, rows = self.hashes(), self.rows
        starts = (np.arange(len(rows)) - self.offsets[rows]).astype(np.int32)
        remaining_words = self.counts[rows] - starts

        hashes = word_hashes.copy()
        for step in range(1, size):
            within_text = remaining_words[:-step] > step if short_texts else True
            hashes *= _HASH_MULTIPLIER
            np.add(
                hashes[:-step],
                word_hashes[step:],
                out=hashes[:-step],
                where=within_text,
            )
        is_valid = (remaining_words >= size) | (short_texts & (starts == 0))
        return NGrams(hashes[is_valid], rows[is_valid], starts[is_valid])
