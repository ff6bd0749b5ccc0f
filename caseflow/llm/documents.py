"""Helpers for document tables. Operators expect an integer ``doc_id`` and a string ``text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import quote_identifier
from caseflow.operators.ranking import first_per_key


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts first is kept, with
    nulls last. The text column is shuffled only if there are duplicate ids.
    """
    return deduplicate_by_key(docs, "doc_id", "text")


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the first row by ``order_by`` per non-null ``key``. Full rows are shuffled only if duplicates exist."""
    df = df.filter(F.isnotnull(key))
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    wrapped_df = df.select(key, F.struct("*").alias("row"))
    return first_per_key(
        wrapped_df, [key], [F.asc_nulls_last(f"row.{column}") for column in order_by]
    ).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as a long) and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def unpack_row_struct(df: DataFrame, **exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and append the SQL expressions ``exprs``, replacing fields of the same name.

    Operators wrap the caller's columns in this struct to avoid name collisions with their own.
    """
    fields = {
        name.lower(): f"row.{quote_identifier(name)}"
        for name in df.schema["row"].dataType.names
    }
    return df.selectExpr(
        *(fields | {name: f"{expr} AS {name}" for name, expr in exprs.items()}).values()
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null, invalid and conflicting labels."""
    valid_df = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(label AS int) AS label"
    )
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, so the result is independent of partitioning."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(max_rows)
