"""SentencePiece encoding and decoding for BPE models, using backtracking instead of merging.

A sequence of pieces equals the BPE output if and only if every adjacent pair, re-encoded from its
characters, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder therefore takes the longest piece compatible with the previous one, and
backtracks if there is none. Each prefix has only one such sequence, so a failed position is marked
in a bitfield and never retried, which keeps the running time linear.

The ``sentencepiece`` library is used only to read the model file.
"""

import math
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from caseflow.llm.segments import SegmentEncoder, byte_adjacency_matrix
from caseflow.llm.words import byte_set, flatten_bytes
from caseflow.llm.workers import map_texts, ship_package

MAX_CACHED_PAIRS = 200_000
ROWS_PER_DECODE = 512

# The symbol that represents a space in the vocabulary.
_SPACE_MARK = "▁"
_CONTINUATION_BYTES = byte_set(bytes(range(0x80, 0xC0)))
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Any normalisation other than identity changes this text.
_PROBE_TEXT = " A\uff42  \te\u0301 "


class PieceCodec:
    """Column functions that encode and decode with one model file, which is read on the driver.

    The model must be BPE, with byte fallback and without normalisation or user-defined pieces.
    Both functions are row-wise, so row ids, other columns, duplicates and empty tables need no special handling.
    """

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes()
        _validate_model(SentencePieceProcessor(model_proto=self._model))

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids, without BOS or EOS. Null or empty text yields no ids."""
        return map_texts(
            lambda texts: _load_vocabulary(self._model).encode(texts),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Null and control ids are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        ship_package(SparkSession.active())

        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = (
                id_lists[start : start + ROWS_PER_DECODE]
                for start in range(0, len(id_lists), ROWS_PER_DECODE)
            )
            return pa.concat_arrays(
                [_load_vocabulary(self._model).decode(chunk) for chunk in chunks]
            )

        return F.arrow_udf(decode, "string")(ids)


class BacktrackingEncoder:
    """Splits text into the same pieces as BPE merging by ``scores``, highest first and leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        reachable = {piece for piece in scores if self._merge(piece) == [piece]}
        self._matcher = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for piece in reachable:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                prefixes = (piece[:end] for end in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in reachable), piece[0]
                )
        self._matcher.make_automaton()
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(
            lambda left, right: self._merge(left + right) == [left, right]
        )

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_matches = [*text, ""]
        for last_idx, (offset, piece) in self._matcher.iter(text):
            longest_matches[last_idx - offset] = piece

        failed = bytearray(len(text) // 8 + 1)
        pieces = []
        position = 0
        piece = longest_matches[0]
        while piece:
            end = position + len(piece)
            if not failed[end >> 3] & 1 << (end & 7) and (
                not pieces or self._compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                position, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE merges. This takes quadratic time, but the input is at most two pieces long."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts


class _Vocabulary:
    """Encodes and decodes Arrow arrays using a model's pieces, with the space marker replaced by a plain space."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._adds_space = processor.normalize("a") != "a"
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._word_openers = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }
        self._surfaces = pa.array(surfaces, pa.binary())
        self._backtracker = BacktrackingEncoder(
            {
                piece: processor.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )
        can_split = ~byte_adjacency_matrix(self._ids) & ~_CONTINUATION_BYTES
        self._encoder = SegmentEncoder(
            can_split, lambda segments: map(self._encode_segment, segments)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return self._encoder(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        row_offsets = offsets[
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
        ]
        first_nonempty = np.searchsorted(offsets, row_offsets[:-1], "right") - 1
        texts = []
        for (start, end), first_idx in zip(
            pairwise(row_offsets), first_nonempty, strict=True
        ):
            text = _decode_utf8(data[start:end].tobytes())
            has_dummy_prefix = (
                self._adds_space
                and text
                and ids[first_idx].as_py() in self._word_openers
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for piece in self._backtracker.split(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> _Vocabulary:
    """Load the vocabulary, cached per worker so that its segment and pair caches are reused across tasks."""
    return _Vocabulary(model)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _validate_model(processor: SentencePieceProcessor) -> None:
    ids = range(processor.vocab_size())
    special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    scores = [
        processor.get_score(piece_id)
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    # A BPE model scores pieces by their rank, from 0 downwards. User-defined pieces all score 0.
    if (
        not all(score.is_integer() for score in scores)
        or scores.count(0) > 1
        or any(map(processor.is_unused, ids))
    ):
        raise ValueError(
            "only merge-type models without user-defined or unused pieces are supported"
        )
    if sum(map(processor.is_byte, ids)) != 256:
        raise ValueError("only models with byte fallback are supported")
    if processor.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ") not in (
        _PROBE_TEXT,
        " " + _PROBE_TEXT,
    ):
        raise ValueError("only models that don't normalise text are supported")
