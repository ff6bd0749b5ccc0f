"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from caseflow.llm import substring_dedup
from caseflow.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    apply_random_edits,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def find_duplicate_word_positions(
    texts: list[str | None], window: int
) -> set[tuple[int, int]]:
    seen, duplicate_positions = set(), set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(
                    (doc_id, position) for position in range(start, start + window)
                )
            seen.add(ngram)
    return duplicate_positions


@pytest.fixture
def texts(random) -> list[str | None]:
    """Return overlapping excerpts of a long text, edited copies, periodic texts, and texts with highly branched n-gram graphs."""
    long_doc = generate_words(random, 5000)
    documents = [
        long_doc,
        apply_random_edits(random, long_doc, 5),
        generate_words(random, 7) * 12,
    ]
    for _ in range(40):
        start = random.randrange(200)
        documents.append(
            generate_words(random, 9)
            + long_doc[start : start + random.randrange(60)]
            + generate_words(random, 3)
        )
    documents += [random.choices("ab", k=random.randrange(80)) for _ in range(20)]
    random.shuffle(documents)
    return [*EDGE_CASE_TEXTS, *map(" ".join, documents), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "window, fingerprint_bits", [(20, 32), (6, 32), (1, 32), (6, 3), (20, 0)]
)
def test_spans_match_reference_despite_fingerprint_collisions(
    spark, texts, window, fingerprint_bits
):
    spans = find_duplicate_spans(
        create_documents_df(spark, texts), window, fingerprint_bits
    ).collect()
    duplicate_positions = {
        (doc_id, position)
        for doc_id, start, end in spans
        for position in range(start, end)
    }
    assert duplicate_positions == find_duplicate_word_positions(texts, window)


def test_long_duplicate_yields_one_span_per_non_branching_segment(
    spark, random, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "STRETCH_EDGES", 500)
    passage = generate_words(random, 700)
    rows = [
        (0, " ".join(passage)),
        (1, " ".join(passage)),
        (2, " ".join(passage[100:300])),
    ]
    partitioned_df = create_dataframe(spark, SCHEMA, rows).repartitionByRange(
        3, "doc_id"
    )
    assert tuples(find_duplicate_spans(partitioned_df)) == [
        (1, 0, 119),
        (1, 100, 300),
        (1, 281, 519),
        (1, 500, 700),
        (2, 0, 200),
    ]


def test_span_removal_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (-5, "a b c"),
        (1, "  é\ta\nb  c\n\ny z\n"),
        (2, "a b c"),
        (2, "a b c"),
        (3, "p q r p q r p"),
        (4, None),
        (5, "A b c"),
        (5, "a b c"),
        (None, "a b c"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows), "n_words", "spans", "cut", "row", "start"
    )
    assert tuples(
        remove_duplicate_spans(docs_df, window=3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "spans",
        "row",
    ) == [
        (-5, "a b c", 3, 0, "mine", "mine"),
        (1, "  é\ty z\n", 6, 3, "mine", "mine"),
        (2, "", 3, 3, "mine", "mine"),
        (3, "p q r ", 7, 4, "mine", "mine"),
        (4, None, 0, 0, "mine", "mine"),
        (5, "A b c", 3, 0, "mine", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert tuples(remove_duplicate_spans(create_dataframe(spark, SCHEMA, []))) == []
