"""Test the skew-safe operators against brute-force reference implementations."""

import json
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from caseflow.operators import joins, sequences
from caseflow.operators.components import component_roots
from caseflow.operators.concurrency import run_concurrently
from caseflow.operators.frames import literal_frame
from caseflow.operators.histograms import (
    mann_whitney,
    cumulative_incidence,
    survival_curve,
)
from caseflow.operators.intervals import DateRange, count_events_in_ranges
from caseflow.operators.json_objects import with_json_object
from caseflow.operators.ranking import add_row_numbers
from caseflow.operators.rules import Rule, get_rule_error
from caseflow.operators.sequences import compute_transitions
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.odd_tables import NON_OBJECT_PAYLOADS


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_tables(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 100)) AS key"
    )
    return skewed_df, spark.range(90).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    shuffling_spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    skewed_df, lookup_df = make_skewed_tables(shuffling_spark)
    plain_df = skewed_df.join(lookup_df, "key", how)
    salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert tuples(salted_df) == tuples(plain_df)
    assert get_max_partition_fraction(plain_df) > 0.5
    assert get_max_partition_fraction(salted_df) < 0.25


def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 3)
    skewed_df, lookup_df = make_skewed_tables(shuffling_spark)
    assert tuples(joins.salted_join(skewed_df, lookup_df, ["key"], ["id"])) == tuples(
        skewed_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("limit, broadcasts", [(10**6, True), (10, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    shuffling_spark, monkeypatch, capsys, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    skewed_df, lookup_df = make_skewed_tables(shuffling_spark)
    results = {
        "left": joins.LookupTable(lookup_df, ["key"]).join_to(skewed_df, ["id"]),
        "left_semi": joins.semi_join(skewed_df, lookup_df.select("key")),
    }
    for how, result_df in results.items():
        assert tuples(result_df) == tuples(skewed_df.join(lookup_df, "key", how))
        result_df.explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcasts


def test_aqe_splits_skewed_join_with_aggregate_on_same_key(shuffling_spark):
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        shuffling_spark.conf.set(f"spark.sql.adaptive.{name}", "1k")
    shuffling_spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    skewed_df, _ = make_skewed_tables(shuffling_spark)
    counts_df = skewed_df.groupBy("key").count()
    assert tuples(joins.splittable_join(skewed_df, counts_df, ["key"])) == tuples(
        skewed_df.join(counts_df, "key")
    )
    assert get_max_partition_fraction(skewed_df.join(counts_df, "key")) > 0.5
    assert (
        get_max_partition_fraction(joins.splittable_join(skewed_df, counts_df, ["key"]))
        < 0.25
    )


@pytest.mark.parametrize("bits, least_apart", [(2**27, 900), (256, 500)])
def test_split_by_keys_has_no_false_negatives_regardless_of_bitmap_size(
    spark, monkeypatch, bits, least_apart
):
    monkeypatch.setattr(joins, "BITMAP_BITS", bits)
    df = spark.range(1000).selectExpr(
        "id", "if(id < 100, nullif(id % 50, 0), id) AS key"
    )
    unmatched_rows, candidate_rows = map(
        tuples, joins.split_by_keys(df, df.filter("id < 50").select("key"))
    )
    assert sorted(unmatched_rows + candidate_rows) == tuples(df)
    assert min(unmatched_rows) >= (100, 100) and len(unmatched_rows) >= least_apart


def test_row_numbers_are_consecutive_across_partitions(shuffling_spark, random):
    names = [
        None,
        "",
        "Z",
        "a",
        "é",
        *(f"n{random.randrange(10**6)}" for _ in range(500)),
    ]
    random.shuffle(names)
    numbered_df = add_row_numbers(
        create_dataframe(shuffling_spark, "name string", [(name,) for name in names]),
        ["name"],
        "number",
    )
    sorted_names = [None, *sorted(name for name in names if name is not None)]
    assert tuples(numbered_df, "number", "name") == list(enumerate(sorted_names, 1))
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_mann_whitney_matches_pairwise_comparison(spark, random):
    rows = [
        (random.choice("ab"), random.randrange(12), random.choice([True, False, None]))
        for _ in range(300)
    ]
    result_df = mann_whitney(
        create_dataframe(spark, "part string, days int, flag boolean", rows),
        ["part"],
        "days",
        "flag",
    )
    expected = []
    for group in "ab":
        first_sample = [
            days for row_group, days, flag in rows if (row_group, flag) == (group, True)
        ]
        second_sample = [
            days
            for row_group, days, flag in rows
            if (row_group, flag) == (group, False)
        ]
        scores = [2 * (x < y) + (x == y) for x in first_sample for y in second_sample]
        expected.append(
            (group, len(first_sample), len(second_sample), len(scores), sum(scores))
        )
    assert tuples(result_df.drop("z_score")) == expected


def test_z_score_for_separated_and_fully_tied_samples(spark):
    rows = [("apart", days, days <= 3) for days in range(1, 7)] + [
        ("tied", 5, True),
        ("tied", 5, False),
    ]
    result_df = mann_whitney(
        create_dataframe(spark, "part string, days int, flag boolean", rows),
        ["part"],
        "days",
        "flag",
    )
    assert tuples(result_df, "part", "z_score") == [
        ("apart", pytest.approx(4.5 / 5.25**0.5)),
        ("tied", None),
    ]


def test_censored_rows_stay_at_risk_until_censoring_time(spark):
    observations = [
        (1, True, True),
        (2, False, False),
        (2, True, False),
        (3, False, False),
        (4, True, True),
    ]
    df = create_dataframe(
        spark, "days int, ended boolean, failed boolean", observations
    ).withColumn("part", F.lit("all"))
    survival_df = survival_curve(df, ["part"], "days", "ended").drop("part")
    assert tuples(survival_df) == [
        (1, 5, 1, pytest.approx(0.8)),
        (2, 4, 1, pytest.approx(0.6)),
        (4, 1, 1, 0.0),
    ]
    incidence_df = cumulative_incidence(df, ["part"], "days", "ended", "failed").drop(
        "part"
    )
    assert tuples(incidence_df) == [
        (1, 5, 1, pytest.approx(0.2)),
        (4, 1, 1, pytest.approx(0.8)),
    ]


def test_event_counts_match_range_join(spark, random):
    days = [None, *(date(2020, 1, day) for day in range(1, 9))]
    rows = [
        (
            random.randrange(3),
            random.random() < 0.5,
            random.choice(days),
            random.choice(days),
        )
        for _ in range(200)
    ]
    counts_df = count_events_in_ranges(
        create_dataframe(spark, "key int, event boolean, day date, until date", rows),
        ["key"],
        is_event="event",
        day="day",
        totals={"events": "event"},
        ranges={
            "always": DateRange("NOT event"),
            "closed": DateRange("NOT event", "day", "until"),
            "since": DateRange("NOT event", first_day="day"),
            "up_to": DateRange("NOT event", last_day="until"),
        },
    )
    events = [(key, day) for key, is_event, day, _ in rows if is_event]
    ranges = [(key, start, end) for key, is_event, start, end in rows if not is_event]
    pairs = [
        (day, start, end)
        for event_key, day in events
        for range_key, start, end in ranges
        if event_key == range_key
    ]
    assert counts_df.first().asDict() == {
        "events": len(events),
        "always": len(pairs),
        "closed": sum(
            start <= day <= end for day, start, end in pairs if day and start and end
        ),
        "since": sum(start <= day for day, start, _ in pairs if day and start),
        "up_to": sum(day <= end for day, _, end in pairs if day and end),
    }


@pytest.mark.parametrize(
    "long_sequence", [0, 30, 10_000], ids=["all cut", "some cut", "none cut"]
)
def test_computes_transitions_within_and_across_time_buckets(
    shuffling_spark, random, monkeypatch, long_sequence
):
    monkeypatch.setattr(sequences, "LONG_SEQUENCE", long_sequence)
    days = [
        None,
        *(
            date(1970, 1, 1) + timedelta(offset)
            for offset in (-9000, -513, -512, -1, 0, 511, 512, 513, 40_000)
        ),
    ]
    labels = [None, -(2**31), -1, 0, 5, 2**31 - 1]
    rows = [
        (random.randrange(8), random.choice(days), random.choice(labels))
        for _ in range(250)
    ]
    transitions_df = compute_transitions(
        create_dataframe(shuffling_spark, "key int, day date, label int", rows),
        "key",
        "day",
        "label",
    )
    sorted_rows = sorted({row for row in rows if None not in row})
    expected = [
        (a[0], a[2], b[2], (b[1] - a[1]).days)
        for a, b in pairwise(sorted_rows)
        if a[0] == b[0]
    ]
    assert tuples(transitions_df) == sorted(expected)


def test_connected_components_resolve_long_chains_per_scope(spark, random):
    chain = random.sample(range(1, 41), 40)
    edges = [("a", src, dst) for src, dst in pairwise(chain)] + [
        ("b", 7, 9),
        ("b", 9, 8),
        ("b", 3, 3),
    ]
    roots_df = component_roots(
        create_dataframe(spark, "scope string, one int, other int", edges),
        ["scope"],
        "one",
        "other",
    )
    assert tuples(roots_df) == [("a", node, 1) for node in range(2, 41)] + [
        ("b", 8, 7),
        ("b", 9, 7),
    ]


def test_json_parsing_requires_single_object_but_tolerates_field_type_mismatches(spark):
    # The malformed payloads are synthetic.
    expected = {
        '{"code": 1, "name": 20}': (1, "20"),
        '{"code": "1", "name": "a"}': (None, "a"),
        '{"code": 99999999999, "name": "\\u00e9"}': (None, "é"),
        " {}\n": (None, None),
        '{"code": "1", "name": }': None,
        '{"code": NaN}': None,
    } | dict.fromkeys(NON_OBJECT_PAYLOADS)
    payloads_df = create_dataframe(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            with_json_object(
                payloads_df, "doc", "text", "struct<code: int, name: string>"
            ).collect()
        )
        == expected
    )


def test_json_validation_matches_strict_parser_on_truncated_and_spliced_documents(
    spark, random
):
    def is_json_object(text: str) -> bool:
        with suppress(ValueError):
            return isinstance(json.loads(text), dict)
        return False

    # The documents and their fragments are synthetic.
    document = '{"code":1,"lists":{"a":[{"code":"x"}],"b":[{"code":2},{}]},"seal":true,"items":[{"code":3}]}'
    split_points = [
        i
        for i in range(len(document) + 1)
        if set(document[max(i - 1, 0) : i + 1]) & set("{}[],")
    ]
    fragments = [
        document[start:end]
        for start in split_points
        for end in split_points
        if start < end
    ]
    payloads = {
        *fragments,
        *(
            document[:end] + document[start:]
            for start in split_points
            for end in split_points
        ),
    }
    payloads |= {
        "{}" + random.choice(fragments) + random.choice(fragments) for _ in range(5000)
    }
    payloads_df = create_dataframe(spark, "text string", [(text,) for text in payloads])
    for data_type in (
        "struct<code: int, items: array<struct<code: int>>>",
        "map<string, string>",
    ):
        valid_df = with_json_object(payloads_df, "doc", "text", data_type).filter(
            "doc IS NOT NULL"
        )
        assert [text for (text,) in tuples(valid_df, "text")] == sorted(
            filter(is_json_object, payloads)
        )


@pytest.mark.parametrize(
    "condition",
    [None, "", "code IN (1, AND", "unknown > 0", "code + 1", "max(code) > 1", "*"],
)
def test_rule_requires_row_level_boolean_condition(spark, condition):
    df = create_dataframe(spark, "code int, name string", [])
    assert get_rule_error(Rule("a", "b", None, condition), df)
    assert get_rule_error(Rule("a", "b", None, "code > 1 OR name IS NULL"), df) is None


def test_literal_frame_preserves_special_characters_and_nulls(spark):
    rows = [(None, 1), ('it\'s \\ "so"\n${é}', None)]
    assert tuples(literal_frame(spark, rows, "text string, number bigint")) == rows


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
