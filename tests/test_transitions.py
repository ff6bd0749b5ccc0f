"""Tests for movement transitions: exact results, one shuffle for typical cases, and parallelism for skewed cases.

All movements, including those with malformed dates, are synthetic test data.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import copies
from caseflow.operators.sequences import compute_transitions
from caseflow.plans.questions.queries import movement_transitions
from tests.builders import append_input_tables, make_movement
from tests.comparison import tuples

LARGE_CASE_SIZE = 12_000

INVALID_MOVEMENTS = [
    make_movement(None, 0, 1),
    make_movement(None, 1, 2),
    make_movement("a", 1, None),
    *(
        make_movement("a", 1, 3, data_hora_raw=raw_date)
        for raw_date in (None, "", "2020-01", "2020-02-30")
    ),
]


def get_plan_steps(df: DataFrame, capsys) -> list[str]:
    df.explain("formatted")
    return capsys.readouterr().out.split("\n\n")


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "repeated, times", [("a", 2), ("a", LARGE_CASE_SIZE), (None, LARGE_CASE_SIZE)]
)
def test_counts_each_case_once_per_code_pair_regardless_of_size(
    spark, tmp_path, repeated, times
):
    movements = [
        *(
            make_movement("a", day, code)
            for day, code in [(0, 1), (3, 2), (2000, 1), (2010, 2), (2011, 2)]
        ),
        *(make_movement("", day, code, None) for day, code in [(5, 2), (5, 1), (6, 1)]),
        make_movement("single", 0, 1),
        *[make_movement(repeated, 3, 2)] * times,
        *INVALID_MOVEMENTS,
    ]
    assert tuples(
        movement_transitions(
            spark, append_input_tables(tmp_path, case_movements=movements)
        )
    ) == [
        (1, 2, 3, 2, 4.3, 3),
        (2, 1, 2, 2, 999.0, 1),
        (2, 2, 1, 1, 1.0, 1),
    ]


@pytest.mark.parametrize("log", [[], INVALID_MOVEMENTS, [make_movement("a", 0)] * 2])
def test_returns_no_transitions_for_empty_invalid_or_duplicate_input(
    spark, tmp_path, log
):
    assert (
        tuples(
            movement_transitions(
                spark, append_input_tables(tmp_path, case_movements=log)
            )
        )
        == []
    )


def test_non_skewed_cases_are_shuffled_once(spark, odd_dir, capsys):
    plan_steps = get_plan_steps(movement_transitions(spark, odd_dir), capsys)
    assert (
        sum(") Exchange" in step and "numero_processo#" in step for step in plan_steps)
        == 1
    )
    assert not any("Broadcast" in step for step in plan_steps)


def test_large_duplicate_group_is_deduplicated_before_shuffle(spark, tmp_path, capsys):
    transitions_df = movement_transitions(
        spark,
        append_input_tables(
            tmp_path, case_movements=[make_movement("a", 0)] * LARGE_CASE_SIZE
        ),
    )
    assert any(
        ") HashAggregate" in step and "Functions: []" in step
        for step in get_plan_steps(transitions_df, capsys)
    )


@pytest.mark.parametrize("key", ["id % 500", "0L"], ids=["many cases", "a giant case"])
def test_large_input_is_sorted_in_small_partitions(spark, monkeypatch, key):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", LARGE_CASE_SIZE // 30)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 30)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = session.range(LARGE_CASE_SIZE).selectExpr(
        f"{key} AS key", "date_from_unix_date(int(id * 10)) AS day", "1 AS label"
    )
    assert (
        get_max_partition_size(compute_transitions(events_df, "key", "day", "label"))
        < LARGE_CASE_SIZE / 10
    )
