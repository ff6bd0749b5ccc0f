"""Keyset pagination over each court's documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import LookupTable
from caseflow.operators.json_objects import with_json_object
from caseflow.operators.ranking import add_row_numbers

PAGE_SIZE = 2500

_CURSOR = ("source_ts", "doc_id")


def extract_document_keys(captures: DataFrame) -> DataFrame:
    """Return the distinct (court, source timestamp, document id) keys, dropping any with a null."""
    parsed = with_json_object(
        captures, "doc", "raw_payload", "struct<`@timestamp`: string, id: string>"
    )
    return (
        parsed.selectExpr(
            "tribunal_origem", "doc.`@timestamp` AS source_ts", "doc.id AS doc_id"
        )
        .dropna()
        .distinct()
    )


def assign_pages(keys: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each document key a page number and position, and flag the last key of each page as the cursor.

    Row numbers are assigned globally and each court's minimum is subtracted, because a window
    partitioned by court would process the largest court in a single task.
    """
    numbered = add_row_numbers(keys, ["tribunal_origem", *_CURSOR], "number")
    bounds = numbered.groupBy("tribunal_origem").agg(
        F.min("number").alias("lowest"), F.max("number").alias("highest")
    )
    return (
        LookupTable(bounds, ["tribunal_origem"])
        .join_to(numbered, spread_by=["number"])
        .selectExpr(
            "tribunal_origem",
            *_CURSOR,
            f"CAST((number - lowest) div {page_size} + 1 AS int) AS page_no",
            f"CAST((number - lowest) % {page_size} + 1 AS int) AS posicao",
            f"(number - lowest + 1) % {page_size} = 0 OR number = highest AS is_cursor",
        )
    )


def get_next_page(
    keys: DataFrame,
    court: str,
    cursor: tuple[str, str] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the court's page after ``cursor``, or its first page by default. An empty page marks the end."""
    remaining = keys.filter(F.col("tribunal_origem") == court)
    if cursor is not None:
        source_ts, doc_id = cursor
        # Keep the first comparison separate to allow predicate pushdown.
        remaining = remaining.filter(F.col("source_ts") >= source_ts).filter(
            (F.col("source_ts") > source_ts) | (F.col("doc_id") > doc_id)
        )
    return remaining.orderBy(*_CURSOR).limit(page_size)
