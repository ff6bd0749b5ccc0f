"""Tests for token pieces against the reference tokenizer and for packing plans against the minimum sequence count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseflow.llm.packing import assemble_sequences, pack_pieces
from caseflow.llm.packing_patterns import (
    best_fit_decreasing,
    sample_exact_patterns,
    fit_repeats,
    plan_patterns,
)
from caseflow.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from caseflow.llm.token_pieces import _encoder, tokenize_and_split
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_words,
    with_conflicting_columns,
)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert 0 < sum(length * copies for length, copies in pattern) <= len(counts)
        for length, copies in pattern:
            packed_counts[length] += copies * repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_pattern_fitting_outperforms_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    patterns = np.array([[51, 26, 23, 0], [27, 27, 23, 23]])
    assert fit_repeats(patterns, histogram) == pytest.approx([600, 300], abs=0.1)
    assert (
        plan_patterns(histogram).total(),
        best_fit_decreasing(histogram).total(),
    ) == (900, 1100)


def test_packs_typical_lengths_with_minimal_padding():
    rng = np.random.default_rng(1)
    lengths = rng.lognormal(6.3, 1, 200_000).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097)
    assert set(sample_exact_patterns(histogram, rng).sum(axis=1)) == {4096}
    assert plan_patterns(histogram).total() <= 1.0001 * lengths.sum() / 4096


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_segmented_encoding_matches_reference_tokenizer(random, name):
    fragments = [*"aZs't.,|<=-1 \n\t\xa0éİΣ中😀̸́\x1c", "<|endoftext|>", "'ll"]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(30))) for _ in range(3000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        _encoder(tokenizer.to_str().encode())(pa.array(texts)).to_pylist() == expected
    )


def test_packed_sequences_preserve_all_token_ids(spark, random):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(random, 5000)),
        "a " * 63,
        "a " * 64,
    ]
    texts += [
        " ".join(generate_words(random, random.randrange(25))) for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows), "ids", "length"
    )
    pieces_df = tokenize_and_split(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), 64, end_id=1
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "key", "row"), 64
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(64, len(token_ids), 64))
        ):
            expected[
                doc_id,
                piece_index,
                64 * piece_index,
                len(piece),
                piece.tobytes(),
                "mine",
            ] += 1
    assert (
        Counter(tuples(packed_df, "doc_id", "piece", "start", "length", "ids", "key"))
        == expected
    )

    sequences = dict(tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, token_ids in tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)
    assert max(map(len, sequences.values())) == 4 * 64
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / (4 * 64)


def test_empty_input_returns_no_sequences(spark):
    assert (
        tuples(
            pack_pieces(
                tokenize_and_split(
                    create_dataframe(spark, SCHEMA, []),
                    resolve_tokenizer_path(WORD_TOKENIZER),
                    8,
                    1,
                ),
                8,
            )
        )
        == []
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_dataframe(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 9), (2, 0, None), (3, 0, 8)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)
