"""Heuristic quality filtering with thresholds on simple ratios, based on Rae et al., "Scaling Language Models" (2021).

The rules compile to a single expression of built-in functions. It needs no Python UDF or shuffle,
and filtering on it reads each text once. A word is a run of characters other than space and
U+0009 to U+000D. Lines are split on line feeds, and blank lines are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Each window is packed into one sort key: its hash in the high bits and its start index in this many low bits.
_START_BITS = 31

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as be by for from have in is it of on that the this to was with
    auf das dem den der die ein eine für ist mit nicht sich und von zu
    dans de des du en est et la le les par pour que qui sur un une
    con del el es las los no para por se una y
    """.split())

# The ratios a rule can check, mapped to their (numerator, denominator) counts.
RATIOS = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``RATIOS``. Texts with fewer than ``from_words`` words are exempt."""

    ratio: str
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0


BASE_RULES = (Rule("length", lowest=20), Rule("repeated_words", highest=0.3))
STANDARD_RULES = (
    *BASE_RULES,
    Rule("word_length", lowest=2.5, highest=14),
    Rule("symbols", highest=0.15),
    Rule("capitals", highest=0.3),
    Rule("stop_words", lowest=0.02, from_words=50),
    Rule("doubled_words", highest=0.25),
    Rule("duplicate_lines", highest=0.7),
    Rule("bullet_lines", highest=0.9),
    Rule("ellipsis_lines", highest=0.5, from_words=50),
)


def filter_by_rules(
    docs_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, with all columns. Duplicate rows get the same result."""
    return docs_df.filter(evaluate_rules("text", rules)["kept"])


def evaluate_rules(
    text: Column | str,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct with the counts for the full text, the ``failed`` ratios, and a ``kept`` flag.

    Null text is treated as empty. A ratio passes if it equals a bound or is 0/0.
    No other column is read, and empty input gives empty output.
    """
    if unknown := {rule.ratio for rule in rules} - RATIOS.keys():
        raise ValueError(f"unknown ratios: {', '.join(sorted(unknown))}")

    def add_rule_results(counts: Column) -> Column:
        failures = F.array(
            *(F.when(_violates_rule(rule, counts), rule.ratio) for rule in rules)
        ).cast("array<string>")
        failed = F.array_compact(failures)
        return counts.withField("failed", failed).withField("kept", F.size(failed) == 0)

    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        _let(
            words,
            lambda words: _let(
                lines, lambda lines: _text_counts(text, words, lines, stop_words)
            ),
        ),
        add_rule_results,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of where the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def _violates_rule(rule: Rule, counts: Column) -> Column:
    """Check whether a ratio is out of bounds. Uses decimals so rounding can't fail a ratio exactly on a bound."""
    numerator, denominator = RATIOS[rule.ratio]
    min_count, max_count = (
        F.lit(bound).cast("decimal(15, 6)")
        * (counts[denominator] if denominator else 1)
        for bound in (rule.lowest, rule.highest)
    )
    return (counts["n_words"] >= rule.from_words) & (
        (counts[numerator] < min_count) | (counts[numerator] > max_count)
    )


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                lines, lambda line: F.right(line, F.lit(8)).rlike(r"(\.{3}|…)\s*$")
            )
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Window text is only built for duplicate hashes."""

    def build_window(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_keys = F.transform(
        _window_hashes(words),
        lambda window_hash, start: F.shiftleft(window_hash, _START_BITS) + start,
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed: F.shiftright(packed, _START_BITS)
    )
    windows = F.transform(
        candidates,
        lambda packed: build_window(packed.bitwiseAND(2**_START_BITS - 1).cast("int")),
    )
    return _let(
        F.sort_array(_find_duplicates(windows, lambda entry: entry["window"])["start"]),
        count_covered_words,
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words. Each pass doubles the number of words a hash covers."""

    def combine_hashes(step: int, hashes: Column) -> Column:
        shifted_hashes = F.slice(hashes, 1 + step, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted_hashes,
            lambda left, right: left.bitwiseXOR(F.shiftright(right, step)),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = _let(hashes, partial(combine_hashes, step)), width + step
    return F.slice(hashes, 1, F.size(words) - (REPEAT_WINDOW - 1))


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries whose ``key`` is not unique. Sorting the entries must also order them by ``key``."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, matches_neighbour)

    return _let(F.sort_array(entries), filter_adjacent_duplicates)
