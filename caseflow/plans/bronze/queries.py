"""Entry points for running the bronze-layer jobs on a directory of input tables.

Jobs that write tables store them under ``location``, which defaults to a new directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.bronze import fetch_audit, load, paging, quality
from caseflow.plans.bronze.responses import with_document_ids
from caseflow.sources.inputs import input_path, read_input
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import materialize


def bronze_full_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the documents of all full runs into the bronze table, unmodified.

    Downstream layers can then be rebuilt without refetching. Returns the stored rows with each
    document's id and case number.
    """
    responses = read_input(spark, data_dir, "search_pages")
    return with_document_ids(load.load_full_runs(Warehouse(spark, location), responses))


def bronze_complement_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the complement runs to the bronze table, and report the rows added per court.

    A complement run backfills, in smaller pages, the documents that a failed full run missed. The full runs
    are loaded first only if the bronze table doesn't exist yet.
    """
    warehouse = Warehouse(spark, location)
    responses = read_input(spark, data_dir, "search_pages")
    if not warehouse.is_stored(load.CAPTURES):
        load.load_full_runs(warehouse, responses)
    counts_before = materialize(
        warehouse.read(load.CAPTURES).groupBy("tribunal_origem").count()
    )
    summary_after = quality.capture_summary(
        load.append_complement_runs(warehouse, responses)
    )
    return summary_after.join(counts_before, "tribunal_origem", "left").selectExpr(
        "tribunal_origem",
        "coalesce(count, 0) AS rows_before",
        "total_processos - coalesce(count, 0) AS rows_added",
        "total_processos",
        "primeira_ingestao",
        "ultima_ingestao",
    )


def append_captures(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new, deduplicated captures to the bronze table, and summarise the table per court."""
    captures = read_input(spark, data_dir, "case_captures")
    return quality.capture_summary(
        load.append_new_captures(Warehouse(spark, location), captures)
    )


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row quality report for the bronze table: expected schema, no nulls, valid JSON."""
    # Infer the schema from the files, since it is being validated too.
    return quality.build_quality_report(
        spark.read.parquet(input_path(data_dir, "case_captures"))
    )


def court_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collector's fetch statistics per court to identify gaps in coverage."""
    registry = read_input(spark, data_dir, "court_registry")
    return fetch_audit.build_court_load_report(
        read_input(spark, data_dir, "search_pages"), registry
    )


def resume_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page and cursor from which the collector should resume each interrupted run."""
    return fetch_audit.find_resume_cursors(read_input(spark, data_dir, "search_pages"))


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw document count and ingestion time range per court."""
    return quality.capture_summary(read_input(spark, data_dir, "case_captures"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level JSON fields per court to detect schema drift."""
    return quality.profile_payload_fields(read_input(spark, data_dir, "case_captures"))


def keyset_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a page number and position to support resumable exports per court."""
    return paging.assign_pages(
        paging.extract_document_keys(read_input(spark, data_dir, "case_captures"))
    )
