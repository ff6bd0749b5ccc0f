"""Batch tokenization that splits texts at boundaries no token can span and encodes each distinct segment once."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from caseflow.llm.words import binary_array, to_byte_strings, flatten_bytes

# These limits bound worker memory. Segments that aren't cached are simply re-encoded.
MAX_CACHED_SEGMENTS = 700_000
MAX_CACHED_SEGMENT_BYTES = 32
SEGMENTS_PER_CALL = 256


class SegmentEncoder:
    """Tokenizes texts segment by segment, caching the results of ``encode_fn``, which maps strings to token id lists.

    ``can_split[a, b]`` is true if splitting a text between bytes ``a`` and ``b`` leaves its token ids unchanged.
    """

    def __init__(
        self,
        can_split: np.ndarray,
        encode_fn: Callable[[list[str]], Iterable[Sequence[int]]],
    ):
        self._cuts = can_split.ravel()
        self._encode = encode_fn
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text gives an empty list."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(to_byte_strings(segments.dictionary)), pa.binary()
        )
        id_bytes, id_offsets = flatten_bytes(encoded.take(segments.indices))
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
            id_bytes.view(np.int32),
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), MAX_CACHED_SEGMENTS // 2))
        encoded = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), SEGMENTS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + SEGMENTS_PER_CALL]
            for i, ids in zip(
                batch_indices,
                self._encode([segments[i].decode() for i in batch_indices]),
                strict=True,
            ):
                encoded[i] = array("i", ids).tobytes()
                if len(segments[i]) <= MAX_CACHED_SEGMENT_BYTES:
                    self._known[segments[i]] = encoded[i]
        return encoded


def byte_adjacency_matrix(tokens: Iterable[str]) -> np.ndarray:
    """Return a matrix where ``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in any of ``tokens``."""
    adjacent = np.zeros((256, 256), bool)
    for first, second in {
        pair for token in tokens for pair in pairwise(token.encode())
    }:
        adjacent[first, second] = True
    return adjacent
