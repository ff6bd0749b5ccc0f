"""Toxicity scoring based on fuzzy :class:`Lexicon` matches and their surrounding context.

The context window around each match distinguishes abuse from discussion of abuse. A quoted or reported
term is a *mention*; any other match is a *use*, which scores higher if it targets the reader. A logistic
regression combines the summed features, keeping the initial weight of any feature absent from the training data.

Texts are never truncated. Null text is treated as empty, and a text with no matches gets the model's
baseline score. Scores are deterministic and depend only on the text. Empty input gives empty
output, and without labels the model falls back to the seed lexicon and the initial weights.
"""

from collections.abc import Sequence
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
    deduplicate_documents,
)
from caseflow.llm.lexicon import SEED_TERMS, Lexicon, learn_lexicon, split_words
from caseflow.llm.logistic import fit_logistic, sigmoid
from caseflow.llm.words import Words
from caseflow.llm.workers import map_texts
from caseflow.storage.workspace import scratch

MAX_EXAMPLES = 50_000
L2_PENALTY = 0.5

# Maximum distance, in words, from a match to a quotation mark, a preceding reporting word, or a second-person word.
QUOTE_WINDOW = 12
REPORT_WINDOW = 4
ADDRESS_WINDOW = 4

# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTING_WORDS = """
    called insult quoted said says shouted slur term word wrote
    nannte sagte schrieb wort dit écrit mot traité dijo escribió llamó palabra
    """.split()
SECOND_PERSON_WORDS = "you you're yourself dich dir toi tu vous eres tú usted".split()

INITIAL_WEIGHTS = {
    "bias": -4.0,
    "uses": 3.5,
    "use_density": 2.0,
    "aimed_uses": 2.5,
    "mentions": 0.5,
}

_OPENING_QUOTE_PATTERN = "^([\"'“„‘].|«)"
_CLOSING_QUOTE_PATTERN = "[\"'”“’»]!*$"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one weight per feature, in ``INITIAL_WEIGHTS`` order."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (_extract_features(self.lexicon, texts) * self.weights).sum(axis=1)
                )
            )

        return map_texts(score_batch, "double", text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_examples`` rows of ``doc_id`` and ``label`` (1 = toxic).

    Null labels, conflicting labels and labels with no matching document are skipped.
    """
    sampled_labels = F.broadcast(
        bounded_sample(deduplicate_labels(labels), max_examples, "doc_id")
    )
    labelled_docs = deduplicate_documents(select_id_and_text(docs)).join(
        sampled_labels, "doc_id"
    )
    with scratch(docs.sparkSession) as materialize_temp:
        examples = materialize_temp(
            labelled_docs.withColumn("text", F.make_valid_utf8("text"))
        )
        lexicon = learn_lexicon(examples, seed_terms)

        def featurize_batch(texts: pa.Array, batch_labels: pa.Array) -> pa.Array:
            return pa.array(
                list(_extract_features(lexicon, texts, batch_labels.to_numpy())),
                pa.list_(pa.float64()),
            )

        featurized = examples.withColumn(
            "features", map_texts(featurize_batch, "array<double>", "text", "label")
        )
        table = featurized.drop("text").toArrow().sort_by("doc_id")
    initial_weights = np.array(list(INITIAL_WEIGHTS.values()))
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(initial_weights))
    )
    return ToxicityModel(
        lexicon,
        fit_logistic(features, table["label"].to_numpy(), initial_weights, L2_PENALTY),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _extract_features(
    lexicon: Lexicon, texts: pa.Array, training_labels: np.ndarray | None = None
) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Pass ``training_labels`` for texts the lexicon was trained on. Each text's own contribution to the
    term log-odds is then subtracted (leave-one-out), so its features resemble those of unseen text.
    """
    words, normalized_vocab = split_words(texts)
    log_odds = lexicon.look_up(normalized_vocab.to_numpy(zero_copy_only=False).tolist())
    matches = np.flatnonzero(np.isfinite(log_odds)[words.codes])
    rows = np.searchsorted(words.offsets, matches, "right") - 1
    label_contribution = (
        0 if training_labels is None else np.array(lexicon.gains)[training_labels[rows]]
    )
    weights = sigmoid(log_odds[words.codes[matches]] - label_contribution)

    is_mention, is_targeted = _context_flags(words, normalized_vocab, matches, rows)
    uses, targeted_uses, mentions = (
        np.bincount(rows, weights * mask, len(texts))
        for mask in (~is_mention, ~is_mention & is_targeted, is_mention)
    )
    use_density = 100 * uses / (words.counts + 100)
    return np.column_stack(
        [np.ones(len(texts)), *np.log1p([uses, use_density, targeted_uses, mentions])]
    )


def _context_flags(
    words: Words, vocab: pa.Array, matches: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the matches: quoted or reported, and near a second-person word."""
    first = words.offsets[rows]
    last = words.offsets[rows + 1] - 1

    def get_cue_distances(is_cue: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's distance to the previous cue and to the first cue at or after it, within its text."""
        positions = np.flatnonzero(is_cue.to_numpy(zero_copy_only=False)[words.codes])
        positions = np.concatenate([[-np.inf], positions, [np.inf]])
        next_index = np.searchsorted(positions, matches)
        before = positions[next_index - 1]
        after = positions[next_index]
        return np.where(before >= first, matches - before, np.inf), np.where(
            after <= last, after - matches, np.inf
        )

    since_opening, to_opening = get_cue_distances(
        pc.match_substring_regex(words.distinct, _OPENING_QUOTE_PATTERN)
    )
    since_closing, to_closing = get_cue_distances(
        pc.match_substring_regex(words.distinct, _CLOSING_QUOTE_PATTERN)
    )
    since_opening = np.where(to_opening == 0, 0, since_opening)
    is_quoted = (since_opening < since_closing) & (
        np.maximum(since_opening, to_closing) <= QUOTE_WINDOW
    )
    since_report, _ = get_cue_distances(pc.is_in(vocab, pa.array(REPORTING_WORDS)))
    is_targeted = (
        np.minimum(*get_cue_distances(pc.is_in(vocab, pa.array(SECOND_PERSON_WORDS))))
        <= ADDRESS_WINDOW
    )
    return is_quoted | (since_report <= REPORT_WINDOW) & ~is_targeted, is_targeted
