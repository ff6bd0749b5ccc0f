"""Helpers for building DataFrames and controlling how they are evaluated."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.functions.text import quote_literal


def literal_array_sql(values: Iterable, element_type: str) -> str:
    """Return SQL for a constant array, sent to the JVM as one JSON string that Catalyst constant-folds."""
    json_literal = quote_literal(json.dumps(list(values)))
    return (
        f"from_json({json_literal}, 'array<{element_type}>', map('mode', 'FAILFAST'))"
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata that can be read without a Python worker."""
    names = StructType.fromDDL(schema).names
    records = literal_array_sql(
        (dict(zip(names, row, strict=True)) for row in rows), f"struct<{schema}>"
    )
    return spark.range(1, numPartitions=1).selectExpr(f"inline({records})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_by(
    df: DataFrame, *group_cols: Column | str, **aggregates: Column
) -> DataFrame:
    """Return one row per group with the named aggregates, or exactly one row if ``group_cols`` is empty."""
    return df.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def add_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent Catalyst from collapsing expressions or pushing filters on ``column`` past this point.

    The barrier explodes a single-element array, so the data is unchanged.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Without the optimizer barrier, predicate pushdown would copy the expression into those filters.
    """
    return add_optimizer_barrier(df.withColumn(output_col, expr), output_col)
