"""A document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its features, and the probability that one document is
preferred to another is the sigmoid of the difference in their strengths. The weights are therefore
fitted by logistic regression on feature differences. Strengths are only defined up to a constant,
so the classification threshold is set at a quantile of the strengths of all documents.

Texts are not truncated. Null text is treated as empty, and strength depends only on ``text``, so
identical texts get identical strengths. Empty input gives empty output. With no preferences, all
documents tie and are kept.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.documents import (
    bounded_sample,
    select_id_and_text,
    deduplicate_labels,
)
from caseflow.llm.logistic import fit_logistic
from caseflow.llm.quality_rules import STOP_WORDS
from caseflow.llm.words import Words, byte_set, flatten_bytes, run_starts
from caseflow.llm.workers import map_texts
from caseflow.storage.workspace import materialize

MAX_PAIRS = 50_000
L2_PENALTY = 3.0

# Strengths are binned on this grid. Quantiles are exact at bin resolution, and the bin count bounds the rows collected.
GRID_STEP = 1 / 64
GRID_LIMIT = 256

FEATURES = (
    "log_words",
    "brevity",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "stop_words",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "lines",
    "repeated_lines",
)

_PUNCTUATION = ".,;:'\"()-?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_BYTE_CLASSES = [
    byte_set(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS)
]


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per entry in ``FEATURES``."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the log odds that a text is preferred to one of strength 0."""
        return map_texts(
            lambda texts: pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1)
            ),
            "double",
            text,
        )


def preferences_from_labels(labels_df: DataFrame, rounds: int = 8) -> DataFrame:
    """Sample ``winner`` (label 1) and ``loser`` (label 0) pairs, about ``rounds`` per minority-class row.

    Each round hashes the documents into as many buckets as the minority class has rows, then pairs
    one positive with one negative in each bucket.
    """
    labels_df = deduplicate_labels(labels_df)
    num_buckets = max(
        1,
        min(
            labels_df.agg(
                F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
            ).first()
        ),
    )
    candidates_df = labels_df.selectExpr(
        "*", f"explode(sequence(1, {rounds})) AS round"
    )
    candidates_df = candidates_df.selectExpr("*", "xxhash64(round, doc_id) AS draw")
    pairs_df = candidates_df.groupBy("round", F.pmod("draw", F.lit(num_buckets))).agg(
        F.expr("min_by(doc_id, draw) FILTER (WHERE label = 1) AS winner"),
        F.expr("min_by(doc_id, draw) FILTER (WHERE label = 0) AS loser"),
    )
    return pairs_df.select("winner", "loser").dropna().distinct()


def fit_ranker(
    docs_df: DataFrame, preferences_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids, sampled by hash.

    Pairs with a null or unknown id are skipped. If several documents share an id, only one is used.
    """
    pairs_df = preferences_df.selectExpr(
        "CAST(winner AS long) AS winner", "CAST(loser AS long) AS loser"
    ).dropna()
    pairs_df = materialize(bounded_sample(pairs_df, max_pairs, "winner", "loser"))
    sampled_ids_df = F.broadcast(
        pairs_df.selectExpr("explode(array(winner, loser)) AS doc_id")
    )
    features_df = select_id_and_text(docs_df).join(
        sampled_ids_df, "doc_id", "left_semi"
    )
    features_df = features_df.select(
        "doc_id", map_texts(_feature_lists, "array<double>", "text").alias("features")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = table["doc_id"].to_numpy()
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))

    pair_ids = np.column_stack(
        [column.to_numpy() for column in pairs_df.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    differences = features[winners] - features[losers]
    scale = np.sqrt((differences**2).sum(axis=0) / max(1, len(differences))) + 0.01
    weights = fit_logistic(
        differences / scale,
        np.ones(len(differences)),
        np.zeros(len(FEATURES)),
        L2_PENALTY,
    )
    return Ranker(weights / scale)


def quantile_threshold(strengths_df: DataFrame, rejection_rate: float) -> float:
    """Return the highest ``strength`` threshold that rejects at most ``rejection_rate`` of the rows.

    Ties are never split. The threshold is the midpoint between the last rejected bin and the first kept bin.
    """
    bins, counts = _histogram(strengths_df, F.count("*"))
    num_rejected_bins = np.searchsorted(
        np.cumsum(counts) / max(1, counts.sum()), rejection_rate, "right"
    )
    bounds = np.concatenate(
        [[bins.min(initial=0) - 1], bins, [bins.max(initial=0) + 1]]
    )
    return (
        float(bounds[num_rejected_bins] + 1 + bounds[num_rejected_bins + 1])
        / 2
        * GRID_STEP
    )


def fit_rejection_rate(strengths_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the fraction of all (``doc_id``, ``strength``) rows to reject to minimize errors on ``labels_df``."""
    labelled_df = strengths_df.select("doc_id", "strength").join(
        deduplicate_labels(labels_df), "doc_id", "left"
    )
    gain = F.count_if(F.col("label") == 0) - F.count_if(F.col("label") == 1)
    _, counts, gains = _histogram(labelled_df, F.count("*"), gain)
    cum_counts = np.append(0, np.cumsum(counts))
    cum_gains = np.append(0, np.cumsum(gains))
    best_cutoffs = np.flatnonzero(cum_gains == cum_gains.max())
    return (
        float(cum_counts[best_cutoffs[len(best_cutoffs) // 2]] / cum_counts[-1])
        if cum_gains.max() > 0
        else 0.0
    )


def quality_score(
    strength: Column, threshold: float, score_at_threshold: float = 0.5
) -> Column:
    """Map a strength to a score from 0 to 1: the probability of being preferred to a fixed hypothetical document."""
    return 1 / (
        1
        + F.exp(
            threshold
            - _clip_to_grid(strength)
            - math.log(score_at_threshold / (1 - score_at_threshold))
        )
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios are smoothed to avoid extreme values on short texts."""
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    word_rows, trigrams = words.rows, words.grams(3)
    data, offsets = flatten_bytes(words.distinct)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, word_values, len(texts))

    def count_duplicates(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(
            row_indices.astype(np.int64) << 32 | values.astype(np.uint32)
        )
        return np.bincount(
            packed_keys[~run_starts(packed_keys)] >> 32, minlength=len(texts)
        )

    lengths = np.diff(offsets)[words.codes]
    byte_class_counts = [
        np.diff(np.append(0, np.cumsum(mask[data]))[offsets])[words.codes]
        for mask in _BYTE_CLASSES
    ]
    is_stop_word = pc.is_in(words.distinct, pa.array(STOP_WORDS)).to_numpy(
        zero_copy_only=False
    )[words.codes]
    count_features = [
        sum_per_text(is_stop_word),
        sum_per_text(lengths <= 3),
        sum_per_text(~run_starts(word_rows, words.codes)),
        count_duplicates(word_rows, words.codes),
        count_duplicates(trigrams.rows, trigrams.hashes >> 32),
        lines.counts,
    ]
    n_words = words.counts + 5
    n_bytes = sum_per_text(lengths) + 25
    return np.column_stack(
        [
            np.log(n_words),
            5 / n_words,
            np.log(n_bytes / n_words),
            *(sum_per_text(counts) / n_bytes for counts in byte_class_counts),
            *(count / n_words for count in count_features),
            count_duplicates(lines.rows, lines.codes) / (lines.counts + 1),
        ]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))


def _clip_to_grid(strength: Column) -> Column:
    return F.least(F.greatest(strength, F.lit(-GRID_LIMIT)), F.lit(GRID_LIMIT))


def _histogram(strengths_df: DataFrame, *agg_exprs: Column) -> np.ndarray:
    """Return the sorted non-empty bins, followed by one row of per-bin values for each aggregate."""
    bin_index = F.floor(_clip_to_grid(F.col("strength")) / GRID_STEP)
    bin_rows = (
        strengths_df.filter("strength IS NOT NULL")
        .groupBy(bin_index)
        .agg(*agg_exprs)
        .collect()
    )
    return np.array(sorted(bin_rows), np.int64).reshape(-1, 1 + len(agg_exprs)).T
