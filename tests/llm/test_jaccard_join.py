"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from caseflow.llm import jaccard_join
from caseflow.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from caseflow.llm.linkage import connected_components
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


def get_shingles(text: str | None, size: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations([entry for entry in enumerate(shingle_sets) if entry[1]], 2)
    similarities = {
        (left_id, right_id): Fraction(len(a & b), len(a) + len(b) - len(a & b))
        for (left_id, a), (right_id, b) in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.fixture
def texts(random) -> list[str | None]:
    """Return edge cases, very long texts, chains of incremental edits, and overlapping small-vocabulary texts."""
    long_doc = generate_words(random, 30_000)
    documents = [long_doc, apply_random_edits(random, long_doc, 20)]
    for length in (12, 30, 60, 120):
        variants = [generate_words(random, length)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    random, random.choice(variants[-4:]), random.randrange(4)
                )
            )
        documents += variants
    documents += [random.choices("abc", k=random.randrange(1, 60)) for _ in range(80)]
    random.shuffle(documents)
    return [*EDGE_CASE_TEXTS, *map(" ".join, documents), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("threshold, size", [(0.9, 3), (0.6, 5)])
def test_clusters_match_brute_force_connected_components(
    spark, texts, monkeypatch, threshold, size
):
    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 4)
    shingle_sets = [get_shingles(text, size) for text in texts]
    components = list(range(len(texts)))
    for pair in brute_force_similar_pairs(shingle_sets, threshold):
        min_component, max_component = sorted(components[doc_id] for doc_id in pair)
        components = [
            min_component if component == max_component else component
            for component in components
        ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]
    assert (
        tuples(
            cluster_near_duplicates(create_documents_df(spark, texts), threshold, size)
        )
        == expected
    )


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_ENTRIES", 4)
    shingle_sets = [get_shingles(text, 3) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(shingle_sets, 0.75).items()
        if set(pair) <= set(set_ids)
    ]
    result = find_similar_pairs(create_documents_df(spark, texts), 0.75, 3)
    assert tuples(result.members, "doc_id", "set_id") == list(enumerate(set_ids))
    assert tuples(result.links) == expected
    assert 0.75 in [similarity for *_, similarity in expected]


def test_large_cluster_deduplicates_to_one_row_with_few_comparisons(spark, random):
    original = generate_words(random, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(random, original, doc_id % 3)))
        for doc_id in range(-3, 600)
    ]
    rows += [rows[0], (-3, None), (None, "no id"), (700, None), (701, None)]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows), "component_id", "count", "row", "size"
    )
    compared_pairs = []
    original_verify = jaccard_join._PrefixIndex.verify

    def verify_spy(index, pairs):
        compared_pairs.extend(tuples(pairs))
        return original_verify(index, pairs)

    with patch.object(jaccard_join._PrefixIndex, "verify", verify_spy):
        deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (700, None),
        (701, None),
    ]
    assert len(compared_pairs) == len(set(compared_pairs)) < 10 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert tuples(cluster_near_duplicates(create_dataframe(spark, SCHEMA, []))) == []


def test_connected_components_merge_across_tasks(spark, random):
    edges_df = create_dataframe(
        spark,
        "one long, other long",
        [*pairwise(random.sample(range(30), 30)), (41, 40)],
    )
    assert tuples(connected_components(edges_df, links_per_task=10)) == [
        (node, 0) for node in range(1, 30)
    ] + [(41, 40)]
