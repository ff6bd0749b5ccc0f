"""Tests for pairwise preference learning and quantile thresholding."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseflow.llm.logistic import fit_logistic, sigmoid
from caseflow.llm.quality_ranker import (
    FEATURES,
    fit_rejection_rate,
    fit_ranker,
    preferences_from_labels,
    quality_score,
    quantile_threshold,
    extract_text_features,
)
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


def test_pairwise_logistic_regression_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(5)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    winner_minus_loser = (
        np.where(rng.random(20_000) < sigmoid(differences @ weights), 1, -1)[:, None]
        * differences
    )
    assert fit_logistic(
        winner_minus_loser, np.ones(20_000), np.zeros(3), 1.0
    ) == pytest.approx(weights, abs=0.08)


def test_features_are_finite_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert batch_features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]


def test_ranker_trained_on_preferences_generalises_to_unseen_texts(spark, random):
    def generate_noisy_text(noise_level: int) -> str:
        return " ".join(
            word + "#$" * (position % 4 < noise_level)
            for position, word in enumerate(generate_words(random, 80))
        )

    docs_df = create_documents_df(
        spark, [generate_noisy_text(doc_id % 4) for doc_id in range(80)]
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(80) if doc_id % 4 < 3] + [
        (None, 1),
        (0, 999),
        (5, 5),
    ]
    ranker = fit_ranker(
        with_conflicting_columns(docs_df.union(docs_df), "features"),
        create_dataframe(spark, "winner long, loser long", pairs),
    )
    unseen_df = create_documents_df(
        spark,
        [
            *map(generate_noisy_text, range(4)),
            None,
            "",
            " ".join(generate_words(random, 50_000)),
        ],
    )
    *strengths_by_noise, null_strength, empty_strength, long_strength = [
        strength
        for _, strength in tuples(unseen_df.select("doc_id", ranker.strength("text")))
    ]
    assert strengths_by_noise == sorted(strengths_by_noise, reverse=True)
    assert null_strength == empty_strength and np.isfinite(long_strength)


def test_preference_pairs_are_bounded_and_prefer_positive_labels(spark):
    labels = [(doc_id, int(doc_id >= 20)) for doc_id in range(2000)] + [
        (0, 1),
        (None, 0),
        (5000, None),
    ]
    pairs = tuples(
        preferences_from_labels(
            create_dataframe(spark, LABELS_SCHEMA, labels), rounds=8
        )
    )
    assert 60 <= len(pairs) <= 8 * 19
    assert all(0 < loser < 20 <= winner < 2000 for winner, loser in pairs)


def test_quantile_threshold_applies_rejection_rate_without_splitting_ties(spark):
    strengths_df = create_dataframe(
        spark,
        "doc_id long, strength double",
        list(enumerate([-900, -2, 1, 1, 1, 3, 4, 5, 6, 900])),
    )
    for rejection_rate, expected_rejected in {
        0: 0,
        0.2: 2,
        0.4: 2,
        0.5: 5,
        1: 10,
    }.items():
        score = quality_score(
            F.col("strength"), quantile_threshold(strengths_df, rejection_rate), 0.3
        )
        assert strengths_df.filter(score < 0.3).count() == expected_rejected
    assert (
        fit_rejection_rate(
            strengths_df,
            create_dataframe(spark, LABELS_SCHEMA, [(0, 0), (3, 0), (5, 1), (9, 1)]),
        )
        == 0.5
    )


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    labels_df = create_dataframe(spark, LABELS_SCHEMA, [])
    for docs_df in (
        create_dataframe(spark, SCHEMA, []),
        create_documents_df(spark, EDGE_CASE_TEXTS),
    ):
        strengths_df = docs_df.withColumn(
            "strength",
            fit_ranker(docs_df, preferences_from_labels(labels_df)).strength("text"),
        )
        threshold = quantile_threshold(
            strengths_df, fit_rejection_rate(strengths_df, labels_df)
        )
        assert strengths_df.filter(F.col("strength") < threshold).isEmpty()
