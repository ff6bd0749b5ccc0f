"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.documents import select_id_and_text
from caseflow.llm.segments import SegmentEncoder, byte_adjacency_matrix
from caseflow.llm.words import WHITE_SPACE, binary_array, byte_set, batch_slices
from caseflow.llm.workers import ship_package

# If a tokenizer gives this text the same ids with and without segmentation, it is assumed to do so for all texts.
_PROBE_TEXT = (
    "It's 12, isn't it?\n\nYes.\tÉtÉ! a\xa0  b \u0301c  \r\n(d); e-f/g_h... i:j "
)


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and split into pieces of up to ``max_tokens``.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty text gives only ``end_id``.
    Rows with a null or duplicate ``doc_id`` are encoded normally, other columns are ignored, and empty
    input gives no pieces. The tokenizer file is read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("capacity must be at least 1")
    ship_package(docs_df.sparkSession)
    definition = Path(tokenizer_path).read_bytes()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encoder(batch["text"][rows]),
                    max_tokens,
                    end_id,
                )

    texts_df = select_id_and_text(docs_df).withColumn("text", F.make_valid_utf8("text"))
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> SegmentEncoder:
    """Return this worker's encoder, which is reused across tasks to preserve its segment cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    is_space, is_letter, is_punctuation = map(
        byte_set,
        (WHITE_SPACE, string.ascii_letters.encode(), string.punctuation.encode()),
    )
    is_word_end = np.outer(~is_space, is_space) | np.outer(is_letter, is_punctuation)
    in_special_token = byte_adjacency_matrix(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    word_encoder = SegmentEncoder(is_word_end & ~in_special_token, encode)
    if word_encoder(pa.array([_PROBE_TEXT])).to_pylist() == encode([_PROBE_TEXT]):
        return word_encoder
    return SegmentEncoder(np.zeros_like(is_word_end), encode)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id)
    offsets += np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // max_tokens)
    row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(row_indices))
        - (np.cumsum(piece_counts) - piece_counts)[row_indices]
    )
    boundaries = np.append(
        offsets[row_indices] + piece_indices * max_tokens, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(boundaries),
            "ids": binary_array(token_ids, boundaries),
        }
    )
