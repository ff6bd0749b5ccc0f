"""Tests for Hilbert curve adjacency and for nearest-neighbour search against brute force."""

import logging
import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.hilbert import hilbert_index
from caseflow.llm.neighbours import nearest_neighbours
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clusters, widest_window", [(200, 60), (4000, 2000)])
def test_recall_holds_out_of_sample_and_clustered_data_uses_narrow_windows(
    spark, caplog, clusters, widest_window
):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(clusters, 32)), 4000 // clusters, axis=0)
    vectors += rng.normal(0, 0.2, vectors.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, 4000, 5)
        for neighbour_id in np.argsort(-similarities[query_id])[:5]
    }

    vectors_df = create_dataframe(spark, SCHEMA, list(enumerate(vectors.tolist())))
    with caplog.at_level(logging.INFO, "caseflow.llm.neighbours"):
        result = tuples(
            nearest_neighbours(
                vectors_df, F.col("vec_id") % 5 == 0, k=5, sample_size=150
            )
        )
    assert [row[:2] for row in result] == list(product(range(0, 4000, 5), range(1, 6)))
    assert len(
        {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in result}
        & ground_truth
    ) >= 0.9 * len(ground_truth)
    assert all(
        score == pytest.approx(similarities[query_id, neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in result
    )
    assert caplog.records[-1].args[0] <= widest_window


def test_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)] + [
        (100, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(50, [1e300]), (60, [0.0, 2.0]), (61, [3.0, 4.0])]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]]
    )
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows), "vector", "asked", "score", "rank"
    )
    assert tuples(
        nearest_neighbours(
            vectors_df, F.expr("vec_id < 10 OR vec_id IN (60, 100, 399)"), k=2
        )
    ) == [
        (60, 1, 61, 0.8),
        (60, 2, 50, 0.0),
        (100, 1, 50, 1.0),
        (100, 2, 101, 1.0),
        (399, 1, 50, 1.0),
        (399, 2, 100, 1.0),
    ]


def test_duplicate_ids_use_smallest_valid_vector(spark):
    rows = [
        (1, [4.0, 3.0]),
        (1, [0.0, 1.0]),
        (1, [0.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [1.0, 0.0]),
        (3, [2.0, 9.0]),
    ]
    neighbours_df = nearest_neighbours(
        create_dataframe(spark, SCHEMA, rows), F.col("vec_id") < 3, k=5
    )
    assert tuples(neighbours_df) == [
        (1, 1, 2, 0.8),
        (1, 2, 3, 0.0),
        (2, 1, 1, 0.8),
        (2, 2, 3, 0.6),
    ]


@pytest.mark.parametrize("size, expected", [(0, []), (1, []), (2, [(0, 1, 1, -1.0)])])
def test_returns_all_candidates_when_fewer_than_k(spark, size, expected):
    vectors_df = create_dataframe(spark, SCHEMA, [(0, [1.0]), (1, [-2.0])][:size])
    assert tuples(nearest_neighbours(vectors_df, F.col("vec_id") == 0, k=5)) == expected
