"""Tests for fuzzy matching against edit distance, context-aware scoring, and training. All insults are synthetic test data."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm.levenshtein import FuzzyMatcher
from caseflow.llm.toxicity import drop_toxic, fit_toxicity
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéz")),
)
def test_fuzzy_matcher_returns_exactly_the_terms_within_max_edit_distance(
    max_edits, words
):
    matcher = FuzzyMatcher(max_edits)
    for word in words:
        expected = [
            (term, distance(word, term))
            for term in sorted(max_edits)
            if distance(word, term) <= max_edits[term]
        ]
        assert list(matcher.matches(word)) == expected


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(
        create_dataframe(spark, SCHEMA, []), create_dataframe(spark, LABELS_SCHEMA, [])
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in tuples(
            create_documents_df(spark, texts)
            .coalesce(1)
            .select("doc_id", model.score("text"))
        )
    ]


def test_flags_misspelled_abuse_but_not_quoted_or_reported_abuse(spark, untrained):
    abusive = [
        "You stupid, worthless idiot!",
        "you stup1d worthles IDI0T",
        'The "report" is by a stupid, worthless idiot and pathetic "expert".',
        "I said you moron, you idiot.",
    ]
    harmless = [
        'The letter began "you stupid, worthless idiot" and was never sent.',
        "La lettre disait « you stupid worthless idiot » au début.",
        "The mayor was called a stupid worthless idiot.",
        "Your idiom is worth less than a scrum.",
    ]
    assert min(score_texts(spark, untrained, abusive)) > 0.7
    assert max(score_texts(spark, untrained, harmless)) < 0.7


def test_keeps_edge_case_texts_and_detects_abuse_at_end_of_long_text(
    spark, random, untrained
):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        " ".join(generate_words(random, 50_000)) + " you stupid idiot",
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, [*enumerate(texts), (None, "a"), (None, "a")]),
        "score",
        "label",
    )
    filtered_df = drop_toxic(docs_df, untrained)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in tuples(filtered_df, "doc_id")] == [
        None,
        None,
        *range(len(texts) - 1),
    ]
    assert tuples(drop_toxic(docs_df.limit(0), untrained)) == []


def test_learns_terms_from_distinct_texts_and_ignores_duplicates(spark, random):
    def generate_text(*extra_words: str) -> str:
        words = [*generate_words(random, 40), *extra_words]
        return " ".join(random.sample(words, len(words)))

    clean = [generate_text("closer") for _ in range(300)]
    toxic = [generate_text("grobnik", "flurzhead") for _ in range(20)] + [
        generate_text("grobnik", "bystander")
    ] * 20
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    labels += [(0, 1), (1, 0), (2, None), (None, 1), (9999, 1)]
    model = fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, clean + toxic), "label"),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )

    assert {"grobnik", "flurzhead"} <= model.lexicon.log_odds.keys()
    assert (
        "bystander" not in model.lexicon.log_odds and "closer" in model.lexicon.harmless
    )
    exact_match_score, misspelled_score, harmless_score = score_texts(
        spark,
        model,
        [
            generate_text("Grobnik!", "flurzhead"),
            generate_text("gr0bnik", "flurzhed"),
            generate_text("closer", "bystander"),
        ],
    )
    assert min(exact_match_score, misspelled_score) > 0.7 and harmless_score < 0.1


def test_learns_stems_from_rare_variants_but_not_from_single_term_or_document(
    spark, random
):
    def generate_text(*extra_words: str) -> str:
        words = [*generate_words(random, 40), *extra_words]
        return " ".join(random.sample(words, len(words)))

    suffixes = [
        vowel + consonants
        for vowel in "aeiou"
        for consonants in ("ch", "ng", "st", "rt")
    ]
    clean = [generate_text() for _ in range(300)] + [
        generate_text("schnurps") for _ in range(3)
    ]
    toxic = [
        generate_text(f"schnurp{first_suffix}", f"schnurp{second_suffix}")
        for first_suffix, second_suffix in zip(suffixes[::2], suffixes[1::2])
    ]
    toxic += [generate_text("grobnik") for _ in range(10)] + [
        generate_text("grobnik", *(f"wander{suffix}" for suffix in suffixes))
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    model = fit_toxicity(
        create_documents_df(spark, clean + toxic),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )

    assert (
        "schnurp" in model.lexicon.stems
        and not {"grob", "grobnik", "wander"} & model.lexicon.stems.keys()
    )
    unseen_variants_score, *harmless_scores = score_texts(
        spark,
        model,
        [
            generate_text("Schnurpheit", "schnurpy"),
            generate_text("schnurps", "schnurps"),
            generate_text("grobschen", "wanderer"),
        ],
    )
    assert unseen_variants_score > 0.7 and max(harmless_scores) < 0.1
