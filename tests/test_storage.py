"""Tests for storage guarantees across overwrites, replayed batches and interrupted writes."""

from dataclasses import replace
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import ArithmeticException

from caseflow.storage.appends import append_new_rows, read_append_table
from caseflow.storage.batches import KeyedTable
from caseflow.storage.catalog import apply_comments, list_catalog_columns
from caseflow.storage.files import CommitLog, exists, move
from caseflow.storage.warehouse import TableSpec, Warehouse
from caseflow.storage.workspace import (
    CHECKPOINT_SETTING,
    scratch,
    get_shared_dir,
    stage,
)
from tests.builders import create_dataframe
from tests.comparison import tuples

SCHEMA = "name string, amount bigint"
COLUMNS = {"name": "string", "amount": "bigint"}
AMOUNTS = TableSpec(
    "amounts",
    "Some amounts.",
    COLUMNS,
    {"name": "The owner's name.", "amount": "How much."},
)


def test_overwrite_resolves_columns_by_name_and_preserves_comments(spark, warehouse):
    warehouse.overwrite(AMOUNTS, create_dataframe(spark, SCHEMA, [("old", 1)]))
    stored_df = warehouse.overwrite(
        AMOUNTS,
        create_dataframe(spark, "amount int, other int, name string", [(2, 0, "new")]),
    )
    assert tuples(stored_df) == [("new", 2)]
    assert tuples(list_catalog_columns(warehouse, ["amounts"])) == [
        ("amounts", "amount", "bigint", "How much."),
        ("amounts", "name", "string", "The owner's name."),
    ]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    existing_df = create_dataframe(spark, SCHEMA, [("old", 1)])
    failing_df = spark.range(3).selectExpr("'new' AS name", "1 DIV id AS amount")
    assert not warehouse.is_stored(AMOUNTS)
    warehouse.overwrite(AMOUNTS, existing_df)
    warehouse.publish("published", existing_df)
    with pytest.raises(ArithmeticException):
        warehouse.overwrite(AMOUNTS, failing_df)
    with pytest.raises(ArithmeticException):
        warehouse.publish("published", failing_df)
    with pytest.raises(ValueError):
        warehouse.overwrite(
            AMOUNTS, existing_df.limit(0), check=Mock(side_effect=ValueError)
        )
    assert warehouse.is_stored(AMOUNTS)
    assert (
        tuples(warehouse.read(AMOUNTS))
        == tuples(spark.table(warehouse.qualified("published")))
        == [("old", 1)]
    )


@pytest.mark.parametrize(
    "moves_before_the_stop, name", [(0, "old"), (1, "new"), (2, "new")]
)
def test_overwrite_interrupted_during_swap_leaves_one_complete_version(
    spark, warehouse, moves_before_the_stop, name
):
    warehouse.overwrite(AMOUNTS, create_dataframe(spark, SCHEMA, [("old", 1)]))
    remaining_moves = [move] * moves_before_the_stop
    with patch(
        "caseflow.storage.warehouse.move", lambda *paths: remaining_moves.pop()(*paths)
    ), pytest.raises(IndexError):
        warehouse.overwrite(AMOUNTS, create_dataframe(spark, SCHEMA, [("new", 1)]))
    assert tuples(Warehouse(spark, warehouse.root).read(AMOUNTS)) == [(name, 1)]


def test_scratch_files_are_deleted_on_exit_and_staged_files_persist(spark):
    with scratch(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        scratch_files = scratch_df.inputFiles()
        staged_df = stage(scratch_df)
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)
    assert tuples(staged_df) == [(0,), (1,), (2,)]


def test_table_data_persists_after_catalog_entry_is_dropped(spark, warehouse):
    warehouse.overwrite(AMOUNTS, create_dataframe(spark, SCHEMA, [("a", 1)]))
    spark.sql(f"DROP TABLE {warehouse.qualified('amounts')}")
    assert tuples(Warehouse(spark, warehouse.root).sizes([AMOUNTS])) == [
        ("amounts", 1, 2)
    ]


def test_overwrite_recreates_table_on_schema_change(spark, warehouse):
    df = create_dataframe(spark, SCHEMA, [("a", 1)])
    warehouse.overwrite(AMOUNTS, df)
    assert tuples(
        warehouse.overwrite(replace(AMOUNTS, columns={"amount": "string"}), df)
    ) == [("1",)]


def test_column_comments_are_applied_in_order_despite_failures(spark, warehouse):
    warehouse.overwrite(AMOUNTS, create_dataframe(spark, SCHEMA, [("a", 1)]))
    special_chars_comment = 'it\'s a \\ "note"\nin ${two} lines'
    comments = [
        (1, "amounts", "name", "first"),
        (2, "others", "name", "lost"),
        (3, "amounts", " name", "lost"),
        (4, "AMOUNTS", "Name", special_chars_comment),
        (5, "amounts", "name", None),
    ]
    for _ in range(2):
        report_df = apply_comments(
            warehouse,
            ["amounts"],
            create_dataframe(spark, "column_notes", comments[::-1]),
        )
        assert tuples(report_df, "note_id", "status", "stored_comment") == [
            (1, "applied", special_chars_comment),
            (2, "unknown_table", None),
            (3, "unknown_column", None),
            (4, "applied", special_chars_comment),
            (5, "no_text", special_chars_comment),
        ]
    assert tuples(warehouse.read(AMOUNTS)) == [("a", 1)]


def test_append_deduplicates_rows_without_rewriting_files(spark, tmp_path):
    table_dir = tmp_path / "table"
    assert read_append_table(spark, str(table_dir), SCHEMA).isEmpty()
    append_new_rows(
        create_dataframe(spark, SCHEMA, [("a", None), ("a", None)]),
        str(table_dir),
        list(COLUMNS),
    )
    original_files = {path: path.read_bytes() for path in table_dir.glob("*.parquet")}
    for _ in range(2):
        append_new_rows(
            create_dataframe(spark, SCHEMA, [("a", None), (None, None), ("a", 1)]),
            str(table_dir),
            list(COLUMNS),
        )
    assert tuples(read_append_table(spark, str(table_dir), SCHEMA)) == [
        (None, None),
        ("a", None),
        ("a", 1),
    ]
    assert {path: path.read_bytes() for path in original_files} == original_files


def test_upserts_match_dict_updates_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, "name", max_versions=3)
    expected = {}
    for batch_index, keys in enumerate(
        [["a", "b", None], ["b", None], ["c", "b"], [], ["a"]]
    ):
        table.upsert(
            create_dataframe(spark, SCHEMA, [(key, batch_index) for key in keys]),
            f"batch {batch_index}/5",
        )
        table.compact()
        expected |= dict.fromkeys(keys, batch_index)
        assert set(tuples(table.read())) == set(expected.items())
        assert table.read().count() == len(expected)
    assert tuples(
        table.fetch(create_dataframe(spark, "name string", [("a",), ("a",), ("z",)]))
    ) == [("a", 4)]
    assert tuples(table.read(after="batch 1/5")) == [(None, 1), ("a", 0), ("b", 1)]
    assert len(table.superseded_folders()) == 4

    table.upsert(create_dataframe(spark, SCHEMA, [("a", 99)]), "batch 0/5")
    assert dict(table.read().collect()) == expected


def test_small_batch_reads_only_matching_files_without_rewriting_them(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "a table"), COLUMNS, "name", max_versions=1
    )
    table.upsert(
        spark.range(2000, numPartitions=20).selectExpr(
            "string(id) AS name", "id AS amount"
        ),
        "first",
    )
    fetched_df = table.fetch(
        create_dataframe(spark, "name string", [("0",), ("999",), ("unknown",)])
    )
    assert tuples(fetched_df) == [("0", 0), ("999", 999)]
    assert (len(fetched_df.inputFiles()), len(table.read().inputFiles())) == (2, 20)
    table.upsert(fetched_df, "second")
    assert table.superseded_folders() == []


def test_compaction_range_partitions_files_by_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(session, str(tmp_path), COLUMNS, "name", max_versions=1)
    df = session.range(1000, 3000).selectExpr("string(id) AS name", "id AS amount")
    key_range_df = df.filter("amount < 1050")
    table.upsert(df.repartition(8, "amount"), "first")
    table.upsert(df.filter("amount = 2999"), "second")
    assert len(table.fetch(key_range_df).inputFiles()) == 8
    table.compact()
    assert (
        len(table.fetch(key_range_df).inputFiles()),
        len(table.read().inputFiles()),
    ) == (1, 8)
    assert tuples(table.read()) == tuples(df)


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, stopping_at):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), COLUMNS, "name")

    open_table().upsert(create_dataframe(spark, SCHEMA, [("a", 1)]), "first")
    snapshot_df = open_table().read()
    changes_df = create_dataframe(spark, SCHEMA, [("a", 2), ("b", 2)])
    with stopping_at(CommitLog, "record"):
        open_table().upsert(changes_df, "second")
    assert tuples(open_table().read()) == [("a", 1)]

    open_table().upsert(changes_df, "second")
    assert tuples(open_table().read()) == [("a", 2), ("b", 2)]
    assert tuples(snapshot_df) == [("a", 1)]


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings,
        sparkContext=Mock(master="yarn", getCheckpointDir=Mock(return_value=None)),
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "/shared/work"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/work")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))
