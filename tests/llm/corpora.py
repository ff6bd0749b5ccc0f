"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_dataframe

SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  ONE\n",
    "one two",
    "É é no\xa0break wide \x00 \x1c \x85 😀 é 中文",
    "line\r\nline\r\n\n \nline\nline",
    "same " * 300,
    "x" * 3000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate mostly unique random words interspersed with stop words."""
    syllables = ["ba", "ke", "li", "mo", "nu", "pa", "re", "si", "tu", "vo", "wé", "zy"]
    return [
        (
            rng.choice(["the", "of", "and"])
            if index % 4 == 1
            else "".join(rng.choices(syllables, k=4))
        )
        for index in range(num_words)
    ]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return edited


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create documents with sequential IDs from 0, distributed out of order across three partitions."""
    return create_dataframe(spark, SCHEMA, list(enumerate(texts))[::-1]).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
