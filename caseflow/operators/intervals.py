"""Count events within date ranges using a sweep line instead of a range join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EVENTS = "_events"
_UNBOUNDED_START = "CAST(NULL AS date)"


@dataclass(frozen=True)
class DateRange:
    """A date range for each row that satisfies ``applies``. All three fields are SQL expressions.

    Bounds are inclusive, and omitting one leaves that side unbounded. A range is empty if it ends before
    it starts or a bound evaluates to null. Events with a null date match only fully unbounded ranges.
    """

    applies: str
    first_day: str | None = None
    last_day: str | None = None

    @property
    def ends(self) -> list[str]:
        """The bounds that are specified."""
        return [bound for bound in (self.first_day, self.last_day) if bound]


def count_events_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    is_event: str,
    day: str,
    totals: Mapping[str, str],
    ranges: Mapping[str, DateRange],
) -> DataFrame:
    """Return one row with the number of matching (range, event) pairs for each entry in ``ranges``.

    A pair matches if it shares ``keys`` and the event falls within the range. ``totals`` defines
    conditional row counts to compute in the same pass.

    Events and range bounds are aggregated per key and day. A running sum over the days then gives
    the number of active ranges at each event. A key with millions of events and ranges therefore
    produces one row per calendar day instead of their Cartesian product.
    """
    deltas = [(_EVENTS, is_event, day, 1)]
    deltas += [
        (name, condition, _UNBOUNDED_START, 1) for name, condition in totals.items()
    ]
    for name, span in ranges.items():
        is_nonempty = (
            f"({span.applies}) AND {span.ends[0]} <= {span.ends[-1]}"
            if span.ends
            else span.applies
        )
        deltas.append((name, is_nonempty, span.first_day or _UNBOUNDED_START, 1))
        if span.last_day:
            deltas.append((name, is_nonempty, f"date_add({span.last_day}, 1)", -1))

    window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    active_ranges = _sum_daily_deltas(df, keys, deltas).withColumns(
        {name: F.sum(name).over(window) for name in ranges}
    )
    dated_events = f"if(_day IS NULL, 0, {_EVENTS})"
    counts = {name: name for name in totals}
    counts |= {
        name: f"{dated_events if span.ends else _EVENTS} * {name}"
        for name, span in ranges.items()
    }
    return active_ranges.selectExpr(
        *(f"coalesce(sum({count}), 0) AS {name}" for name, count in counts.items())
    )


def _sum_daily_deltas(
    df: DataFrame, keys: Sequence[str], deltas: list[tuple[str, str, str, int]]
) -> DataFrame:
    """Sum ``(counter, condition, day, delta)`` entries by key and day, with one column per counter."""
    counters = list(dict.fromkeys(counter for counter, *_ in deltas))
    structs = [
        f"struct({counters.index(counter)} AS _counter, {day} AS _day, if({condition}, {delta}, 0) AS _step)"
        for counter, condition, day, delta in deltas
    ]
    return (
        df.filter(" OR ".join(f"({condition})" for _, condition, *_ in deltas))
        .selectExpr(*keys, f"inline(array({', '.join(structs)}))")
        .filter("_step <> 0")
        .groupBy(*keys, "_day")
        .agg(
            *(
                F.expr(f"sum(if(_counter = {index}, _step, 0)) AS {name}")
                for index, name in enumerate(counters)
            )
        )
    )
