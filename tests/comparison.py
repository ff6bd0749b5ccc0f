"""Helpers for comparing Spark results with literal rows or reference SQL run in DuckDB."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from caseflow.sources.inputs import input_path
from caseflow.sources.schemas import INPUT_TABLES
from caseflow.sql_specs import prepend_spec_ctes


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    collected = [tuple(row) for row in rows.select(*columns or ["*"]).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(rows: DataFrame, key: str = "numero_processo") -> dict[object, Row]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(input_path(data_dir, table))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def replace_input_tables(
    connection: duckdb.DuckDBPyConnection, **statements: str
) -> None:
    """Replace each named input table with its query result, simulating one layer feeding the next."""
    results = {
        table: run_sql(connection, prepend_spec_ctes(statement))
        for table, statement in statements.items()
    }
    for table, result in results.items():
        connection.execute(f"DROP VIEW {table}")
        connection.register(table, result)


def run_sql(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    """Run a SQL statement and return the result as an Arrow table."""
    return pa.table(connection.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: pa.Table, json_columns: tuple[str, ...] = ()
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Values in ``json_columns`` are compared as normalized JSON.
    """
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    actual_rows = _rows(actual_table, json_columns)
    expected_rows = _rows(expected, json_columns)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows(table: pa.Table, json_columns: tuple[str, ...]) -> Counter:
    def normalize_value(column: str, value):
        if column in json_columns:
            return json.dumps(json.loads(value), sort_keys=True)
        return round(value, 10) if isinstance(value, float) else value

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )
