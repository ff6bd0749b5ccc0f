"""Tests comparing the array helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import words
from caseflow.llm.buckets import pack, unpack
from caseflow.llm.words import Words, batch_slices
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of


def test_splits_words_on_ascii_whitespace_only():
    tokenized = Words.of(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == [
        word for text in EDGE_CASE_TEXTS for word in words_of(text)
    ]
    assert tokenized.counts.tolist() == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab \n", max_size=16), max_size=6),
    st.integers(1, 4),
    st.booleans(),
)
def test_ngram_hashes_match_iff_words_match(texts, size, short_texts):
    expected = [
        (row, start, tuple(text.split()[start : start + size]))
        for row, text in enumerate(texts)
        for start in range(
            max(len(text.split()) - size + 1, bool(short_texts and text.split()))
        )
    ]
    ngrams = Words.of(pa.array(texts, pa.string())).grams(size, short_texts)
    assert list(zip(ngrams.rows, ngrams.starts)) == [ngram[:2] for ngram in expected]
    ngram_words = [ngram[2] for ngram in expected]
    assert (
        len(set(zip(ngrams.hashes, ngram_words)))
        == len(set(ngram_words))
        == len(set(ngrams.hashes))
    )


def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_text(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["abcd", None, "x" * 25, *["abcd"] * 9]
    batches = [texts[row_slice] for row_slice in batch_slices(pa.array(texts))]
    assert sum(batches, []) == texts
    assert all(sum(len(text or "") for text in batch[1:]) < 10 for batch in batches)


def test_pack_unpack_round_trip():
    record_dtype = np.dtype([("small", "<u4"), ("large", "<i8")])
    packed = pack(
        np.array([5, -1, 5]),
        record_dtype,
        np.array([1, 2, 3]),
        np.array([-(2**62), 0, 7]),
    )
    assert packed["bucket"].to_pylist() == [-1, 5]
    assert unpack(pa.table(packed[1:]), record_dtype).tolist() == [
        (1, -(2**62)),
        (3, 7),
    ]
