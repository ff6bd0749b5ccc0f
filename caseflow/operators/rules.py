"""Rule-based row classification using an ordered list of SQL conditions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from caseflow.operators.frames import compute_once, literal_array_sql

MATCHES_COLUMN = "_matches"


@dataclass(frozen=True)
class Rule:
    """A rule that assigns a category to rows matching a SQL condition."""

    rule_id: str
    category: str
    description: str | None
    condition: str | None


def with_rule_matches(
    df: DataFrame, rules: Sequence[Rule], output_col: str = MATCHES_COLUMN
) -> DataFrame:
    """Add an array with one boolean match flag per rule. A null result counts as false.

    All conditions are combined into one expression, so Spark evaluates common subexpressions, such
    as a lowercased string, only once per row.
    """
    no_match = F.lit(False)
    flags = F.array(*(F.coalesce(F.expr(rule.condition), no_match) for rule in rules))
    return compute_once(df, output_col, flags.cast("array<boolean>"))


def first_match_value(
    values: Sequence, matches_col: str = MATCHES_COLUMN, data_type: str = "string"
) -> Column:
    """Return the entry in ``values`` (one per rule) for the first matching rule, or null if none matches."""
    return F.expr(
        f"get({literal_array_sql(values, data_type)}, CAST(array_position({matches_col}, true) AS int) - 1)"
    )


def last_match_value(values: Sequence, matches_col: str = MATCHES_COLUMN) -> Column:
    """Return the entry in ``values`` (one per rule) for the last matching rule, or null if none matches."""
    return first_match_value(values[::-1], f"reverse({matches_col})")


def matches_category(
    rules: Sequence[Rule], category: str, matches_col: str = MATCHES_COLUMN
) -> Column:
    """Return whether the rule for ``category`` matches, even if an earlier rule also matches."""
    return F.expr(f"{matches_col}[{[rule.category for rule in rules].index(category)}]")


def match_count(matches_col: str = MATCHES_COLUMN) -> Column:
    """Return the number of matching rules."""
    return F.expr(f"size(array_remove({matches_col}, false))")


def get_rule_error(rule: Rule, df: DataFrame) -> str | None:
    """Validate a rule against ``df`` without reading data. Return the error message, or None if it is valid."""
    if rule.condition is None:
        return "no condition"
    try:
        fields = df.select(F.expr(rule.condition)).schema.fields
        if [field.dataType for field in fields] != [BooleanType()]:
            return "not a boolean condition"
        # Analyze the condition as a filter to reject aggregate and window functions.
        df.filter(rule.condition)
    except AnalysisException as error:
        return str(error).strip().splitlines()[0]
    return None
