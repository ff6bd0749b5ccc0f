"""Read and write column comments in the catalog."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import quote_identifier, quote_literal
from caseflow.operators.frames import literal_frame
from caseflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_TARGET_KEY = ["_table", "_column"]


def list_catalog_columns(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return the name, type and comment of every top-level column of ``tables`` from the catalog."""
    rows = [
        (
            table,
            field.name,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
        )
        for table in tables
        for field in warehouse.spark.table(warehouse.qualified(table)).schema
    ]
    schema = "table_name string, column_name string, data_type string, comment string"
    return literal_frame(warehouse.spark, rows, schema)


def apply_comments(
    warehouse: Warehouse, tables: Sequence[str], notes: DataFrame
) -> DataFrame:
    """Set column comments from ``notes`` and return the status of each note.

    Only the latest valid note for each column is applied, so at most one row per column is collected
    to the driver. Notes that have an unknown target, have null text or are rejected by the catalog
    are reported without blocking the others.
    """
    notes = _with_target_key(notes, "tabela", "coluna")
    latest_notes = (
        notes.filter("comentario IS NOT NULL")
        .join(_get_target_columns(warehouse, tables), _TARGET_KEY)
        .groupBy("table_name", "column_name")
        .agg(
            F.max("note_id").alias("note_id"),
            F.max_by("comentario", "note_id").alias("text"),
        )
    )
    rejected_ids = [
        note.note_id
        for note in latest_notes.orderBy("note_id").collect()
        if not _set_comment(warehouse, note.table_name, note.column_name, note.text)
    ]
    status = (
        F.when(
            ~F.col("_table").isin([table.lower() for table in tables]), "unknown_table"
        )
        .when(F.isnull("column_name"), "unknown_column")
        .when(F.isnull("comentario"), "no_text")
        .when(F.col("note_id").isin(rejected_ids), "refused")
        .otherwise("applied")
    )
    return notes.join(
        _get_target_columns(warehouse, tables), _TARGET_KEY, "left"
    ).select(
        "note_id",
        "tabela",
        "coluna",
        status.alias("status"),
        F.col("comment").alias("stored_comment"),
    )


def _with_target_key(df: DataFrame, table_col: str, column_col: str) -> DataFrame:
    return df.withColumns(
        {"_table": F.lower(table_col), "_column": F.lower(column_col)}
    )


def _get_target_columns(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    return _with_target_key(
        list_catalog_columns(warehouse, tables), "table_name", "column_name"
    )


def _set_comment(warehouse: Warehouse, table: str, column: str, comment: str) -> bool:
    alter_clause = (
        f"ALTER COLUMN {quote_identifier(column)} COMMENT {quote_literal(comment)}"
    )
    try:
        warehouse.spark.sql(f"ALTER TABLE {warehouse.qualified(table)} {alter_clause}")
    except AnalysisException as error:
        log.warning(
            "the catalog refused the comment on %s.%s: %s", table, column, error
        )
        return False
    return True
