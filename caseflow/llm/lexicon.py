"""A weighted lexicon of abusive terms, learnt from labelled texts and a list of seed terms.

A weight is the probability that a word is abusive, given its document frequency in toxic and clean texts.
The misspellings of each term are weighted in the same way, per edit distance, so a term that resembles
many harmless words is restricted to exact matches. Evidence is also aggregated over the inflected forms
of each stem, which detects terms whose individual forms are too rare, and forms unseen in training.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.levenshtein import FuzzyMatcher
from caseflow.llm.words import (
    Words,
    binary_array,
    byte_set,
    flatten_bytes,
    batch_slices,
)
from caseflow.llm.workers import ship_package
from caseflow.storage.workspace import scratch

# Common insults in English, German, French and Spanish.
SEED_TERMS = tuple("""
    asshole bastard bitch cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum stupid worthless
    abschaum arschloch dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
    """.split())

# The fraction of texts with an abusive term that are toxic, and the prior log odds that a word or seed is abusive.
MIN_TOXIC_FRACTION = 0.9
WORD_LOG_ODDS = -7.0
SEED_LOG_ODDS = 5.0
# The minimum log odds for keeping a term or misspelling, and the penalty per edit.
MIN_LOG_ODDS = -1.5
LOG_ODDS_PER_EDIT = 2.0

# A word matches a stem if it is the stem plus an optional suffix. Both lengths are in characters.
MIN_STEM_LENGTH = 4
MAX_SUFFIX_LENGTH = 5

_IS_SEPARATOR = byte_set(b".,;:?/()[]{}<>")
_TRIM_CHARS = string.punctuation + "“”„‘’«»¡¿…"


@dataclass(frozen=True)
class Lexicon:
    """The log odds of abuse for each term, indexed by allowed edit distance starting at 0.

    ``harmless`` is an allowlist of words that match a term or stem but occur in clean texts. ``gains`` holds
    the log odds added per clean and per toxic text. ``stems`` holds the log odds shared by all forms of a stem.
    """

    log_odds: dict[str, tuple[float, ...]]
    harmless: frozenset[str] = frozenset()
    gains: tuple[float, float] = (0.0, 0.0)
    stems: dict[str, float] = field(default_factory=dict)

    def look_up(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's log odds from its exact or fuzzy match, or from its stem if higher; -inf if unmatched."""
        matcher = _matcher(
            tuple((term, len(odds) - 1) for term, odds in self.log_odds.items())
        )
        scores = np.full(len(words), -np.inf)
        for i, word in enumerate(words):
            if word in self.log_odds:
                scores[i] = self.log_odds[word][0]
            elif (matches := matcher.matches(word)) and word not in self.harmless:
                scores[i] = max(self.log_odds[term][edits] for term, edits in matches)
        for i, odds in _match_stems(words, self.stems):
            if words[i] not in self.harmless:
                scores[i] = max(scores[i], odds)
        return scores


def split_words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Split on whitespace and separators; return the words and each distinct word trimmed and lowercased."""
    data, offsets = flatten_bytes(texts)
    words = Words.of(
        binary_array(
            np.where(_IS_SEPARATOR[data], np.uint8(ord(" ")), data), offsets
        ).view(pa.string())
    )
    return words, pc.utf8_lower(pc.utf8_trim(words.distinct, _TRIM_CHARS))


def learn_lexicon(examples: DataFrame, seeds: Sequence[str] = SEED_TERMS) -> Lexicon:
    """Learn the terms that predict toxicity from word counts over a bounded sample of ``text`` and ``label``."""
    ship_package(examples.sparkSession)
    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = min((n_toxic + 1) / (n_total + 10), 0.5)
    gains = math.log((1 - MIN_TOXIC_FRACTION) / (1 - base_rate)), math.log(
        MIN_TOXIC_FRACTION / base_rate
    )
    terms = dict.fromkeys((seed.lower() for seed in seeds), SEED_LOG_ODDS)

    with scratch(examples.sparkSession) as stage_temp:
        evidence = gains[0] * F.col("clean") + gains[1] * F.col("toxic")
        counts = stage_temp(
            _word_counts(examples).select("word", "clean", evidence.alias("evidence"))
        )
        candidates = counts.filter(
            F.col("word").isin(*terms)
            | (F.col("evidence") + WORD_LOG_ODDS >= MIN_LOG_ODDS)
        )
        terms |= {
            word: terms.get(word, WORD_LOG_ODDS) + evidence
            for word, _, evidence in candidates.collect()
        }
        terms = {
            term: odds for term, odds in sorted(terms.items()) if odds >= MIN_LOG_ODDS
        }
        budgets = tuple((term, _max_edit_distance(term)) for term in terms)
        stems = _find_toxic_stems(examples, counts, gains[1])
        fuzzy_matches = sorted(
            counts.mapInArrow(
                partial(_find_fuzzy_matches, budgets=budgets, stems=stems),
                counts.schema,
            ).collect()
        )

    harmless = (
        frozenset(
            word
            for word, n_clean, evidence in fuzzy_matches
            if n_clean > 1 and evidence < 0
        )
        - terms.keys()
    )
    misspelling_evidence = defaultdict(float)
    for word, _, evidence in fuzzy_matches:
        if word not in harmless and word not in terms:
            for match in _matcher(budgets).matches(word):
                misspelling_evidence[match] += evidence

    log_odds = {}
    for term, max_edits in budgets:
        log_odds[term] = (terms[term],)
        for edits in range(1, max_edits + 1):
            odds = (
                min(log_odds[term][-1], SEED_LOG_ODDS)
                - LOG_ODDS_PER_EDIT
                + misspelling_evidence[term, edits]
            )
            if odds < MIN_LOG_ODDS:
                break
            log_odds[term] += (odds,)
    return Lexicon(log_odds, harmless, gains, stems)


def _max_edit_distance(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@lru_cache(maxsize=1)
def _matcher(budgets: tuple[tuple[str, int], ...]) -> FuzzyMatcher:
    """Return a fuzzy matcher, cached per worker so that its states are reused across tasks."""
    return FuzzyMatcher(dict(budgets))


def _find_toxic_stems(
    examples: DataFrame, counts: DataFrame, toxic_gain: float
) -> dict[str, float]:
    """Return the log odds of the stems whose forms jointly predict toxicity.

    The highest-scoring form is excluded so that a single term doesn't flag every word with the same prefix.
    A stem's evidence is capped by its number of distinct toxic texts, however many forms each contains.
    """
    stem_lengths = f"sequence(greatest({MIN_STEM_LENGTH}, length(word) - {MAX_SUFFIX_LENGTH}), length(word))"

    def explode_stems(words: DataFrame) -> DataFrame:
        exploded = words.filter(F.length("word") >= MIN_STEM_LENGTH).selectExpr(
            "*", f"explode({stem_lengths}) AS letters"
        )
        return exploded.withColumn("stem", F.left("word", "letters"))

    stem_evidence = (
        explode_stems(counts)
        .groupBy("stem")
        .agg(F.expr("sum(evidence) - greatest(max(evidence), 0) AS evidence"))
    )
    stem_evidence = dict(
        stem_evidence.filter(
            F.col("evidence") + WORD_LOG_ODDS >= MIN_LOG_ODDS
        ).collect()
    )
    occurrences = explode_stems(_toxic_word_occurrences(examples)).filter(
        F.col("stem").isin(*stem_evidence)
    )
    text_counts = sorted(
        occurrences.groupBy("stem").agg(F.count_distinct("text_id")).collect()
    )
    # Round because the last digits of a floating-point sum depend on the partitioning.
    stems = {
        stem: WORD_LOG_ODDS + min(round(stem_evidence[stem], 4), toxic_gain * count)
        for stem, count in text_counts
    }
    return {stem: odds for stem, odds in stems.items() if odds >= MIN_LOG_ODDS}


def _match_stems(
    words: Sequence[str], stems: dict[str, float]
) -> Iterator[tuple[int, float]]:
    """Yield the word index and the stem's log odds for every match between ``words`` and ``stems``."""
    prefixes = {stem[:MIN_STEM_LENGTH] for stem in stems}
    for i, word in enumerate(words):
        if word[:MIN_STEM_LENGTH] in prefixes:
            for stem_length in range(
                max(MIN_STEM_LENGTH, len(word) - MAX_SUFFIX_LENGTH), len(word) + 1
            ):
                if word[:stem_length] in stems:
                    yield i, stems[word[:stem_length]]


def _toxic_word_occurrences(examples: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` per toxic text, with hashes of the text and the adjacent words."""
    schema = "word string, text_id long, before long, after long"
    return (
        examples.filter("label = 1")
        .select("text")
        .mapInArrow(_hash_word_contexts, schema)
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each ``word``.

    Toxic occurrences are deduplicated by their adjacent words. Otherwise duplicates of a single
    text would turn all its rare words into terms.
    """
    clean_counts = examples.filter("label = 0").mapInArrow(
        _document_frequencies, "word string, clean long"
    )
    occurrences = _toxic_word_occurrences(examples)
    toxic_counts = occurrences.groupBy("word").agg(
        F.least(F.count_distinct("before"), F.count_distinct("after")).alias("toxic")
    )
    counts = (
        clean_counts.unionByName(toxic_counts, allowMissingColumns=True)
        .filter("word <> ''")
        .fillna(0)
    )
    return counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _first_word_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield the normalised words of each batch slice and the position of each word's first occurrence per text."""
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            words, normalised = split_words(batch["text"][rows])
            normalised = normalised.dictionary_encode()
            words = Words(
                normalised.dictionary,
                normalised.indices.to_numpy()[words.codes],
                words.offsets,
            )
            yield words, np.unique(
                words.rows.astype(np.int64) << 32 | words.codes, return_index=True
            )[1]


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, positions in _first_word_occurrences(batches):
        counts = np.bincount(words.codes[positions], minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "clean": counts})


def _hash_word_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, positions in _first_word_occurrences(batches):
        hashes = words.hashes().view(np.int64)
        rows = words.rows[positions]
        prev_idx = np.maximum(positions - 1, words.offsets[rows])
        next_idx = np.minimum(positions + 1, words.offsets[rows + 1] - 1)
        word = words.distinct.take(words.codes[positions])
        text_ids = np.diff(np.append(0, np.cumsum(hashes))[words.offsets])[rows]
        yield pa.record_batch(
            {
                "word": word,
                "text_id": text_ids,
                "before": hashes[prev_idx],
                "after": hashes[next_idx],
            }
        )


def _find_fuzzy_matches(
    batches: Iterable[pa.RecordBatch],
    budgets: tuple[tuple[str, int], ...],
    stems: dict[str, float],
) -> Iterator[pa.RecordBatch]:
    matcher = _matcher(budgets)
    for batch in batches:
        words = batch["word"].to_pylist()
        is_match = np.array([bool(matcher.matches(word)) for word in words], bool)
        is_match[[i for i, _ in _match_stems(words, stems)]] = True
        yield batch.filter(pa.array(is_match))
