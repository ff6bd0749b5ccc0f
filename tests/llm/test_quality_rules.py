"""Tests for the compiled quality rules, using pure-Python reference counts and a failing text for each rule."""

import re
from collections import Counter

import pytest

from caseflow.llm import quality_rules
from caseflow.llm.quality_rules import Rule, evaluate_rules, filter_by_rules
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    create_documents_df,
    get_query_plan,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def compute_reference_counts(text: str) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    duplicate_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def verdicts(spark, texts, *rules) -> list:
    return [
        result
        for _, result in tuples(
            create_documents_df(spark, texts).select(
                "doc_id", evaluate_rules("text", *rules)
            )
        )
    ]


@pytest.mark.parametrize("hash_bits", [33, 2])
def test_counts_match_reference_despite_hash_collisions(
    spark, random, monkeypatch, hash_bits
):
    monkeypatch.setattr(quality_rules, "_START_BITS", 64 - hash_bits)
    long_doc = generate_words(random, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(long_doc + long_doc[100:130]),
    ]
    texts += [
        "".join(
            random.choices(["a ", "a ", "a\n", "<é>\t", "\n"], k=random.randrange(60))
        )
        for _ in range(300)
    ]
    assert [result[:5] for result in verdicts(spark, texts)] == [
        compute_reference_counts(text or "") for text in texts
    ]


def test_each_rule_detects_its_violation(spark, random):
    words = generate_words(random, 100)
    lines = [" ".join(words[start : start + 20]) for start in range(0, 100, 20)]
    failing_text_by_rule = {
        "length": " ".join(words[:19]),
        "repeated_words": " ".join(words + words[:20]),
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "capitals": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\nmenu\nhome\nback\nnext\n".join(
            " ".join(generate_words(random, 20)) for _ in range(30)
        ),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "...\r\n".join(lines),
    }
    *failing_results, clean_result = verdicts(
        spark, [*failing_text_by_rule.values(), "\n".join(lines)]
    )
    assert [(result.failed, result.kept) for result in failing_results] == [
        ([rule_name], False) for rule_name in failing_text_by_rule
    ]
    assert clean_result.kept


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    texts = [
        "# " * num_symbols + "a " * (100 - num_symbols) for num_symbols in (28, 29, 30)
    ] + [None]
    assert [
        result.kept for result in verdicts(spark, texts, [Rule("symbols", 0.29, 0.29)])
    ] == [False, True] * 2
    assert all(result.kept for result in verdicts(spark, texts, []))
    with pytest.raises(ValueError, match="colour"):
        evaluate_rules("text", [Rule("colour")])


def test_filter_splits_text_once_without_python_udfs_or_shuffle(
    spark, random, capsys, tmp_path
):
    valid_text = " ".join(generate_words(random, 20))
    docs_df = with_conflicting_columns(
        create_dataframe(
            spark, SCHEMA, [(None, valid_text), (None, valid_text), (1, None)]
        ),
        "kept",
        "n_words",
    )
    docs_df.write.parquet(str(tmp_path / "docs"))
    filtered_df = filter_by_rules(spark.read.parquet(str(tmp_path / "docs")))
    assert tuples(filtered_df) == [(None, valid_text, "mine", "mine")] * 2
    plan = re.sub(
        r"FileScan.*", "", get_query_plan(filtered_df, capsys), flags=re.DOTALL
    )
    assert plan.count("array_remove(split(") == 1
    assert not re.search("Python|Arrow|Exchange", plan)
    assert tuples(filter_by_rules(docs_df.limit(0))) == []
