"""Aggregates for counts and whole-day durations, exact at any data volume.

Means and rates are computed from integer sums, so they are independent of row order and
floating-point rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: str) -> Column:
    """Count the rows that satisfy a SQL condition."""
    return F.expr(f"count(CASE WHEN {condition} THEN 1 END)")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two integers as a double, rounded half away from zero; null for a zero denominator."""
    scale = 10 ** (places + 1)
    divisor = F.when(denominator != 0, denominator)
    scaled_quotient = F.call_function(
        "div", numerator.cast("decimal(30, 0)") * scale, divisor
    )
    return F.round(scaled_quotient, -1) / scale


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(numerator * 100, denominator, places)


def mean(column: str, places: int = 1) -> Column:
    """Return the mean of an integer column, ignoring nulls."""
    return ratio(F.sum(column), F.count(column), places)


def percentile(column: str, fraction: float, data_type: str = "int") -> Column:
    """Return the smallest value with at least ``fraction`` of the non-null values at or below it.

    Spark keeps one counter per distinct value, so for durations in days each group's aggregation
    state is bounded by the date range rather than the number of cases.
    """
    return F.expr(
        f"CAST(percentile_disc({fraction}) WITHIN GROUP (ORDER BY {column}) AS {data_type})"
    )


def median(column: str) -> Column:
    """Return the median, using the lower of the two middle values for an even count."""
    return percentile(column, 0.5)


def null_if_negative(expr: str) -> Column:
    """Replace negative values of a SQL expression with null."""
    return F.expr(f"CASE WHEN {expr} >= 0 THEN {expr} END")
