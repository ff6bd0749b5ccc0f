"""Predict missing movement codes from movement names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import normalize_text_sql
from caseflow.operators.frames import aggregate_by
from caseflow.operators.joins import salted_join
from caseflow.storage.workspace import materialize

_BACKOFF_KEY_COLUMNS = ("vagueness", "clue")


def predict_missing_codes(movements: DataFrame) -> DataFrame:
    """Return the uncoded row count and most likely code for each movement name that appears without a code.

    Uses a backoff classifier. Each name produces keys of decreasing specificity, and each key maps to
    its most frequent code. The prediction comes from the most specific key seen in coded movements,
    with ties broken by highest confidence.
    """
    named_movements = movements.filter("movimento_nome IS NOT NULL")
    name_counts = materialize(
        named_movements.groupBy("movimento_nome", "movimento_codigo").count()
    )
    coded_keys = _build_backoff_keys(name_counts.filter("movimento_codigo IS NOT NULL"))
    code_counts = aggregate_by(
        coded_keys, *_BACKOFF_KEY_COLUMNS, "movimento_codigo", votes=F.sum("count")
    )
    top_code_by_key = aggregate_by(
        code_counts,
        *_BACKOFF_KEY_COLUMNS,
        code=F.expr("min_by(movimento_codigo, struct(-votes, movimento_codigo))"),
        clarity=F.expr("max(votes) / (sum(votes) + 1)"),
    )
    uncoded_keys = _build_backoff_keys(name_counts.filter("movimento_codigo IS NULL"))
    return aggregate_by(
        salted_join(
            uncoded_keys,
            top_code_by_key,
            _BACKOFF_KEY_COLUMNS,
            spread_by=["movimento_nome"],
        ),
        "movimento_nome",
        F.col("count").alias("qtd_movimentos"),
        codigo_previsto=F.expr(
            "min_by(code, struct(code IS NULL, vagueness, -clarity, code))"
        ),
    )


def _build_backoff_keys(name_counts: DataFrame) -> DataFrame:
    """Explode each movement name into one row per backoff key (``clue``), with its level (``vagueness``).

    From most to least specific, the keys are the name without its serial number, its normalized words, their
    three-letter prefixes (robust to abbreviation), each prefix on its own, and an empty catch-all key.
    """
    stems = name_counts.withColumn(
        "stem", F.trim(F.regexp_replace(F.lower("movimento_nome"), r" nº [0-9]+\z", ""))
    )
    normalized_name = F.regexp_replace(
        F.expr(normalize_text_sql("stem")), r"\snº\s[0-9]+", " "
    )
    tokenized = stems.withColumn(
        "words", F.regexp_extract_all(normalized_name, F.lit(r"(\p{L}+)"))
    )
    prefixes = F.expr("transform(words, word -> left(word, 3))")
    backoff_levels = F.array(
        F.array("stem"),
        F.array(F.array_join("words", " ")),
        F.array(F.array_join(prefixes, " ")),
        F.array_distinct(prefixes),
        F.array(F.lit("")),
    )
    keys_by_level = tokenized.select(
        *name_counts.columns, F.posexplode(backoff_levels).alias("vagueness", "clues")
    )
    return keys_by_level.select(
        *name_counts.columns, "vagueness", F.explode("clues").alias("clue")
    )
