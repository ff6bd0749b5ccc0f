"""Tests for the backtracking encoder against naive BPE merging and for the codec against SentencePiece."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caseflow.llm.piece_codec import BacktrackingEncoder, PieceCodec
from caseflow.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, 0)),
    st.text("aabbc", max_size=40),
)
def test_backtracking_matches_naive_bpe_including_tied_scores(merge_scores, text):
    tokens = list(text)
    while candidates := [
        (-merge_scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(tokens))
        if a + b in merge_scores
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    assert BacktrackingEncoder({"a": 0, "b": 0} | merge_scores).split(text) == tokens


def test_encode_and_decode_match_sentencepiece(spark, random, codec, library):
    fragments = [
        *"aZe.;)1\n\r\t▁é中😀́�\U000f0000",
        " ",
        " " * 7,
        "ing",
        "<s>",
        "<0x41>",
        "<unk>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 1000,
        "=" * 999,
        "".join(generate_words(random, 20_000)),
        " ".join(generate_words(random, 20_000)),
    ]
    texts += [
        "".join(random.choices(fragments, k=random.randrange(40))) for _ in range(2000)
    ]
    encoded_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ids"
    ).withColumn("ids", codec.encode("text"))
    expected = [library.encode(text or "") for text in texts]
    assert tuples(encoded_df.select("doc_id", "ids", codec.decode("ids"))) == [
        (doc_id, token_ids, library.decode(token_ids))
        for doc_id, token_ids in enumerate(expected)
    ]


def test_decoding_arbitrary_token_ids_matches_sentencepiece(
    spark, random, codec, library
):
    pieces = [
        "<unk>",
        "▁",
        "▁▁",
        "▁the",
        "e",
        "<0x20>",
        "<0x41>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0xF0>",
        "<0xED>",
    ]
    token_id_lists = [
        [1, *library.piece_to_id(random.choices(pieces, k=random.randrange(1, 8))), 2]
        for _ in range(1500)
    ]
    encoded_df = create_dataframe(
        spark,
        "place int, ids array<int>",
        list(enumerate([None, [], [None], *token_id_lists])),
    )
    decoded = [
        text for _, text in tuples(encoded_df.select("place", codec.decode("ids")))
    ]
    assert decoded == ["", "", "", *library.decode(token_id_lists)]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        tuples(
            create_dataframe(spark, SCHEMA, []).select(
                codec.decode(codec.encode("text"))
            )
        )
        == []
    )
