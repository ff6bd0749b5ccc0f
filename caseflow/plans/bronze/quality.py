"""Read-only data quality checks and profiling for the bronze table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where, total
from caseflow.operators.gates import enforce_checks
from caseflow.operators.json_objects import with_json_object
from caseflow.plans.bronze.load import CAPTURES
from caseflow.sources.schemas import PLACEHOLDER_STRUCT, document_fields
from caseflow.storage.workspace import materialize

log = logging.getLogger(__name__)


def capture_summary(captures: DataFrame) -> DataFrame:
    """Return the row count and the first and last ingestion timestamps per court."""
    return captures.groupBy("tribunal_origem").agg(
        F.count("*").alias("total_processos"),
        F.min("ingestion_timestamp").alias("primeira_ingestao"),
        F.max("ingestion_timestamp").alias("ultima_ingestao"),
    )


def count_invalid_rows_by_court(captures: DataFrame) -> DataFrame:
    """Count each court's total rows, rows with a null, and rows whose payload is not a JSON object.

    A column that is missing or has the wrong type is treated as null, so the report still
    works when the schema doesn't match.
    """
    columns = [
        (
            name
            if (name, data_type) in captures.dtypes
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
        for name, data_type in CAPTURES.columns.items()
    ]
    parsed = with_json_object(
        captures.selectExpr(*columns), "doc", "raw_payload", PLACEHOLDER_STRUCT
    )
    return parsed.groupBy("tribunal_origem").agg(
        F.count("*").alias("total_rows"),
        count_where(" OR ".join(f"{name} IS NULL" for name in CAPTURES.columns)).alias(
            "null_rows"
        ),
        count_where("doc IS NULL").alias("invalid_payloads"),
    )


def build_quality_report(captures: DataFrame) -> DataFrame:
    """Build a single-row pass/fail quality report for the bronze table, and log the counts per court."""
    court_counts = materialize(count_invalid_rows_by_court(captures))
    for row in court_counts.toLocalIterator():
        log.info("court %s: %d rows, %d with a null, %d invalid payloads", *row)
    metrics = court_counts.agg(
        F.lit(captures.dtypes == list(CAPTURES.columns.items())).alias("schema_ok"),
        *(
            total(name).alias(name)
            for name in ("total_rows", "null_rows", "invalid_payloads")
        ),
        F.count("tribunal_origem").alias("courts"),
    )
    return metrics.selectExpr(
        "*", "schema_ok AND null_rows = 0 AND invalid_payloads = 0 AS passed"
    )


def enforce_quality_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing the failed checks, if any, in a :func:`build_quality_report` result."""
    metrics = report.first()
    checks = {
        "schema_ok": metrics.schema_ok,
        "null_rows": metrics.null_rows == 0,
        "invalid_payloads": metrics.invalid_payloads == 0,
    }
    enforce_checks("raw table gate", checks)


def profile_payload_fields(captures: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field per court, and flag whether it is in the declared schema."""
    parsed = with_json_object(captures, "doc", "raw_payload", "map<string, string>")
    fields = "transform(array_distinct(map_keys(doc)), key -> struct(key AS field, doc[key] IS NULL AS is_null))"
    return (
        parsed.selectExpr("tribunal_origem", f"inline({fields})")
        .groupBy("tribunal_origem", "field")
        .agg(
            F.count("*").alias("documents"), count_where("is_null").alias("null_values")
        )
        .withColumn("in_schema", F.col("field").isin(*document_fields()))
    )
