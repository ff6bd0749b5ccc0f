"""Compute transitions between consecutive events, with skew handling for very long sequences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.copies import plan_shuffle
from caseflow.operators.frames import compute_once, union_all

LONG_SEQUENCE = 10_000
PERIOD_DAYS = 512

# Pack each event into one integer that sorts by day and then by label, so aggregations stay hash-based.
_LABEL_RANGE_SIZE = 2**32
_MIN_LABEL = -(2**31)


def compute_transitions(
    events: DataFrame, key: str, day: str, label: str, occurrence: str | None = None
) -> DataFrame:
    """Return the transitions between consecutive distinct events per key, ordered by day and integer label.

    The output has ``key``, ``from_label``, ``to_label`` and ``days``. Events with a null are dropped.
    ``occurrence`` names an extra column that numbers a key's transitions between the same two labels from 1,
    shortest first. Counting rows where it is 1 gives the distinct key count without another shuffle by key.

    Keys are counted eagerly. Each non-skewed sequence is then shuffled once and sorted in a single window.
    Only sequences that skew their hash bucket, through length or duplicates, are split into periods and
    distributed across tasks.
    """
    num_partitions, is_skewed = plan_shuffle(events, key, LONG_SEQUENCE)
    packed_event = F.expr(
        f"unix_date({day}) * {_LABEL_RANGE_SIZE} + {label} - ({_MIN_LABEL})"
    )
    packed = compute_once(events, "_event", packed_event).select(key, "_event").dropna()

    non_skewed = packed if is_skewed is None else packed.filter(~is_skewed)
    parts = [_pair_adjacent_events(non_skewed.repartition(num_partitions, key), key)]
    if is_skewed is not None:
        parts.append(_pair_adjacent_events_by_period(packed.filter(is_skewed), key))
    # Assign occurrence numbers before the union, which would lose the partitioning by key.
    return union_all(_to_transitions(part, key, occurrence) for part in parts)


def _pair_adjacent_events(packed: DataFrame, key: str, *within: str) -> DataFrame:
    """Pair each event ``_to`` with its predecessor ``_from``. Duplicates sort together and are filtered out."""
    previous = F.lag("_event").over(Window.partitionBy(key, *within).orderBy("_event"))
    return packed.select(
        key, previous.alias("_from"), F.col("_event").alias("_to")
    ).filter("_from < _to")


def _pair_adjacent_events_by_period(packed: DataFrame, key: str) -> DataFrame:
    """Like :func:`_pair_adjacent_events`, but limit each window to one key's distinct events in one period.

    Periods are connected by pairing the last event of each with the first event of the next.
    """
    period = F.expr(f"floor({_unpack_day_sql('_event')} / {PERIOD_DAYS})")
    # Both branches reuse this shuffle; without it, each would scan the events separately.
    partitioned = (
        packed.distinct().withColumn("_period", period).repartition(key, "_period")
    )
    bounds = partitioned.groupBy(key, "_period").agg(
        F.min("_event").alias("_to"), F.max("_event").alias("_last")
    )
    cross_period = bounds.select(
        key,
        F.lag("_last").over(Window.partitionBy(key).orderBy("_period")).alias("_from"),
        "_to",
    )
    return _pair_adjacent_events(partitioned, key, "_period").unionByName(
        cross_period.filter("_from IS NOT NULL")
    )


def _to_transitions(
    event_pairs: DataFrame, key: str, occurrence: str | None
) -> DataFrame:
    transitions = event_pairs.selectExpr(
        key,
        f"{_unpack_label_sql('_from')} AS from_label",
        f"{_unpack_label_sql('_to')} AS to_label",
        f"CAST({_unpack_day_sql('_to')} - {_unpack_day_sql('_from')} AS int) AS days",
    )
    if occurrence is None:
        return transitions
    # A key has at most one event per label per day, so the date range bounds the window size.
    window = Window.partitionBy(key, "from_label", "to_label").orderBy("days")
    return transitions.withColumn(occurrence, F.row_number().over(window))


def _unpack_day_sql(event_col: str) -> str:
    return f"shiftright({event_col}, 32)"


def _unpack_label_sql(event_col: str) -> str:
    return f"CAST(pmod({event_col}, {_LABEL_RANGE_SIZE}) + ({_MIN_LABEL}) AS int)"
