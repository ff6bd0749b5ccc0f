"""Test that movement deduplication gives exact counts and keeps partition sizes bounded as the input grows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import copies
from caseflow.plans.silver import queries
from tests.builders import append_input_tables, create_dataframe, make_movement
from tests.comparison import tuples

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        Counter(
            partition_id
            for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def make_large_movement_log(spark, tasks_per_core: int) -> list[dict]:
    row_count = tasks_per_core * spark.sparkContext.defaultParallelism * ROWS_PER_TASK
    return [make_movement(str(i // 10), i % 10, 202) for i in range(row_count)]


def get_shuffle_and_aggregate_steps(df: DataFrame, capsys) -> list[str]:
    """Return the physical plan's Exchange and Aggregate steps in execution order."""
    df.explain()
    return [
        step
        for step in capsys.readouterr().out.splitlines()[::-1]
        if "Exchange" in step or "Aggregate" in step
    ]


@pytest.mark.parametrize("tasks_per_core", [1, 6])
def test_deduplication_keeps_partition_size_bounded_as_input_grows(
    spark, tmp_path, tasks_per_core
):
    movements = make_large_movement_log(spark, tasks_per_core)
    fact_df = queries.movement_fact(
        spark, append_input_tables(tmp_path, case_movements=movements + movements[:50])
    )
    assert tuples(fact_df.groupBy("qtd_ocorrencias").count()) == [
        (1, len(movements) - 50),
        (2, 50),
    ]
    assert get_max_partition_size(fact_df) < 1.5 * ROWS_PER_TASK


def test_classification_reuses_deduplication_partitioning(spark, tmp_path, capsys):
    movements = make_large_movement_log(spark, 6)
    classified_df = queries.classify_movements(
        spark, append_input_tables(tmp_path, case_movements=movements + movements[:50])
    )
    rule_counts_df = classified_df.groupBy("regra_aplicada", "qtd_ocorrencias").count()
    assert tuples(rule_counts_df) == [("R11", 1, len(movements) - 50), ("R11", 2, 50)]
    assert get_max_partition_size(classified_df) < 1.5 * ROWS_PER_TASK
    first_step, *later_steps = get_shuffle_and_aggregate_steps(classified_df, capsys)
    assert "Exchange" in first_step and not any(
        "Exchange" in step for step in later_steps
    )


def test_deduplication_shuffles_once_without_map_side_aggregation(
    spark, tmp_path, capsys
):
    fact_df = queries.movement_fact(
        spark,
        append_input_tables(tmp_path, case_movements=make_large_movement_log(spark, 1)),
    )
    first_step, *later_steps = get_shuffle_and_aggregate_steps(fact_df, capsys)
    assert "Exchange" in first_step and not any(
        "Exchange" in step for step in later_steps
    )


@pytest.mark.parametrize("rows", [10**6, 10**8, 10**11])
def test_rows_per_task_stay_within_limit_at_any_input_size(spark, rows):
    assert rows / copies._task_count(spark, rows) <= copies.MAX_ROWS_PER_TASK


@pytest.mark.parametrize("frequent", ["0", "NULL"])
def test_deduplication_salts_hot_keys(spark, capsys, frequent):
    skewed_df = spark.range(6000, numPartitions=12).selectExpr(
        f"if(id % 2 = 0, {frequent}, nullif(id % 101, 100)) AS key",
        "if(id % 3 = 0, nullif(id % 7, 0), 1) AS value",
    )
    counts_df = copies.deduplicate_with_counts(skewed_df, "copies", "key")
    assert any(
        "Exchange" in step and "_slice" in step
        for step in get_shuffle_and_aggregate_steps(counts_df, capsys)
    )
    assert tuples(counts_df) == tuples(skewed_df.groupBy("key", "value").count())


@pytest.mark.parametrize("keys", [[], [(1,)] * 1000])
def test_duplicate_counts_do_not_depend_on_partition_sizing_table(spark, keys):
    df = create_dataframe(
        spark,
        "key int, value string",
        [(1, "a"), (1, "a"), (1, None), (None, None), (None, None)],
    )
    counts_df = copies.deduplicate_with_counts(
        df, "copies", "key", key_counts_from=create_dataframe(spark, "key int", keys)
    )
    assert tuples(counts_df) == [(None, None, 2), (1, None, 1), (1, "a", 2)]
