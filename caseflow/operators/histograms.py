"""Order statistics computed from histograms (counts per distinct value) instead of raw rows.

Every window in this module runs over a histogram. For durations in days, the window size is
bounded by the date range, regardless of how many rows a group has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where
from caseflow.operators.frames import aggregate_by


def _cumulative_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_cumulative_weight(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add the cumulative and total weights for :func:`weighted_percentile`. Expects one row per group and value."""
    running_window = _cumulative_window(keys, value)
    window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_up_to": F.sum(weight).over(running_window),
            "_all": F.sum(weight).over(window),
        }
    )


def weighted_percentile(value: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative weight reaches ``percent`` of the total."""
    return F.expr(f"min(CASE WHEN _up_to * 100 >= _all * {percent} THEN {value} END)")


def mann_whitney(
    df: DataFrame, keys: Sequence[str], value: str, in_first: str
) -> DataFrame:
    """Run a Mann-Whitney U test on two samples in each group, without a pairwise join.

    Column ``in_first`` assigns each row to a sample. Returns the sample sizes ``n_first`` and
    ``n_second``, their product ``pairs``, and ``half_wins`` (2U): two for each pair in which the value
    of the first sample is smaller and one for each tie. Products use decimals to avoid overflow.
    ``z_score`` is the test statistic, corrected for ties and positive if the first sample tends to be lower.
    """
    histogram = aggregate_by(
        df,
        *keys,
        value,
        _first=count_where(in_first),
        _second=count_where(f"NOT {in_first}"),
    )
    at_or_above = F.sum("_second").over(_cumulative_window(keys, F.desc(value)))
    stats = aggregate_by(
        histogram.withColumn("_at_or_above", at_or_above),
        *keys,
        n_first=F.sum("_first"),
        n_second=F.sum("_second"),
        pairs=F.expr("CAST(sum(_first) AS decimal(15, 0)) * sum(_second)"),
        half_wins=F.expr(
            "sum(CAST(_first AS decimal(15, 0)) * (2 * _at_or_above - _second))"
        ),
        _n=F.expr("CAST(sum(_first + _second) AS double)"),
        _tie_cubes=F.expr("sum(pow(_first + _second, 3))"),
    )
    variance = "pairs * try_divide(pow(_n, 3) - _tie_cubes, 3 * _n * (_n - 1))"
    z_score = F.expr(f"try_divide(half_wins - pairs, sqrt({variance}))")
    return stats.withColumn("z_score", z_score).drop("_n", "_tie_cubes")


def survival_curve(
    df: DataFrame, keys: Sequence[str], time: str, observed: str, **counts: Column
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group. Rows where ``observed`` is false are censored at ``time``.

    Returns ``at_risk``, ``endings``, ``survival`` and any additional ``counts`` for each time with
    at least one observed event.
    """
    histogram = aggregate_by(
        df, *keys, time, _leaving=F.count("*"), endings=count_where(observed), **counts
    )
    at_risk = F.sum("_leaving").over(_cumulative_window(keys, F.desc(time)))
    survival = F.product(F.expr("1 - endings / at_risk")).over(
        _cumulative_window(keys, time)
    )
    steps = histogram.withColumn("at_risk", at_risk).filter("endings > 0")
    return steps.select(
        *keys, time, "at_risk", "endings", survival.alias("survival"), *counts
    )


def cumulative_incidence(
    df: DataFrame, keys: Sequence[str], time: str, observed: str, is_target: str
) -> DataFrame:
    """Compute the Aalen-Johansen cumulative incidence per group for the event flagged by ``is_target``.

    Other observed events are competing risks. Rows where ``observed`` is false are censored at ``time``.
    Returns ``at_risk``, ``events`` and ``incidence`` for each time at which the target event occurs.
    """
    curve = survival_curve(df, keys, time, observed, events=count_where(is_target))
    previous_survival = F.lag("survival", default=1.0).over(
        Window.partitionBy(*keys).orderBy(time)
    )
    steps = curve.withColumn(
        "_step", previous_survival * F.expr("events / at_risk")
    ).filter("events > 0")
    incidence = F.sum("_step").over(_cumulative_window(keys, time))
    return steps.select(*keys, time, "at_risk", "events", incidence.alias("incidence"))
