"""Load the bronze table: full loads and idempotent appends of complement runs, landed files and captures."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caseflow.functions.stats import total
from caseflow.operators.frames import aggregate_by
from caseflow.operators.gates import enforce_checks
from caseflow.operators.joins import LookupTable, semi_join
from caseflow.plans.bronze.responses import (
    PAGE_KEY,
    deduplicate_pages,
    filter_valid_responses,
    hit_count,
    explode_hits,
)
from caseflow.sources.page_files import list_page_files, read_page_bodies
from caseflow.storage.appends import IngestionLog, append_new_rows
from caseflow.storage.warehouse import TableSpec, Warehouse
from caseflow.storage.workspace import materialize, scratch

CAPTURE_COMMENTS = {
    "raw_payload": "The case document as JSON, with every field that the court sent.",
    "tribunal_origem": "Code of the court that the case was fetched from, in upper case.",
    "ingestion_timestamp": "When the batch that brought the document was fetched.",
}
CAPTURES = TableSpec(
    "bronze_capturas",
    "Raw case documents, one row each time a document was fetched.",
    {
        "raw_payload": "string",
        "tribunal_origem": "string",
        "ingestion_timestamp": "timestamp",
    },
    CAPTURE_COMMENTS,
)

_IS_COMPLEMENT = "run_kind = 'complement'"


def load_full_runs(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Overwrite the bronze table with the hits of all full runs after verifying row counts. Returns the stored table.

    Each run is one batch: all its documents use the time of its last response as their ingestion timestamp.
    """
    end_times = LookupTable(
        aggregate_by(responses, "run_id", ingestion_timestamp=F.max("fetched_at")),
        ["run_id"],
    )
    pages = end_times.join_to(
        deduplicate_pages(responses).filter("run_kind = 'full'"), spread_by=["page_no"]
    )

    # Observe the hit counts during the write, so the check doesn't parse the bodies a second time.
    courts = [
        court for (court,) in responses.select(F.upper("tribunal")).distinct().collect()
    ]
    hit_counts = [
        total(F.when(F.col("tribunal_origem") == court, hit_count()))
        for court in courts
    ]
    observation = Observation()

    def verify(written: DataFrame) -> None:
        verify_row_counts(
            written, dict(zip(courts, observation.get["hits"], strict=True))
        )

    hits = explode_hits(pages.observe(observation, F.array(*hit_counts).alias("hits")))
    return warehouse.overwrite(CAPTURES, hits, verify)


def verify_row_counts(stored: DataFrame, hits_per_court: Mapping[str, int]) -> None:
    """Raise :class:`QualityGateError` if any court's stored row count differs from its source hit count."""
    rows_per_court = dict(stored.groupBy("tribunal_origem").count().collect())
    checks = {}
    for court in sorted({*rows_per_court, *hits_per_court}):
        num_rows = rows_per_court.get(court, 0)
        num_hits = hits_per_court.get(court, 0)
        checks[f"{court} has {num_rows} rows for {num_hits} hits"] = (
            num_rows == num_hits
        )
    enforce_checks("raw table load", checks)


def append_complement_runs(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append the complement-run hits not yet in the bronze table. Returns the stored table.

    Pages recorded in the table's :class:`IngestionLog` aren't parsed again, and a restart at any point
    appends exactly the missing pages.
    """
    ingestion_log = IngestionLog(
        warehouse.spark,
        warehouse.location(CAPTURES.name),
        "complements",
        "run_id bigint, page_no int",
    )
    new_keys = (
        responses.filter(_IS_COMPLEMENT)
        .select(*PAGE_KEY)
        .join(ingestion_log.entries(), list(PAGE_KEY), "left_anti")
    )
    with scratch(warehouse.spark) as stage:
        pages = stage(
            deduplicate_pages(semi_join(responses, new_keys)).filter(_IS_COMPLEMENT)
        )
        if not pages.isEmpty():
            hits = explode_hits(
                pages.withColumnRenamed("fetched_at", "ingestion_timestamp")
            )
            ingestion_log.append(CAPTURES.conform(hits), pages.select(*PAGE_KEY))
    return warehouse.read(CAPTURES)


def append_page_files(
    warehouse: Warehouse, landing: str, load_time: datetime, page_per_file: bool = False
) -> DataFrame:
    """Append the hits from landing-zone files that haven't been ingested. Returns the stored table.

    Files are tracked by path, so each must be complete when it appears and immutable afterwards.
    Only new files are read, and a restart at any point ingests exactly the missing files.
    """
    spark = warehouse.spark
    ingestion_log = IngestionLog(
        spark, warehouse.location(CAPTURES.name), "page_files", "file string"
    )
    new_files = materialize(
        list_page_files(spark, landing).join(
            ingestion_log.entries(), "file", "left_anti"
        )
    )
    if paths := [path for (path,) in new_files.collect()]:
        # Only successful responses are written to the landing zone.
        pages = read_page_bodies(spark, landing, paths, page_per_file).withColumn(
            "http_status", F.lit(200)
        )
        hits = explode_hits(filter_valid_responses(pages)).withColumn(
            "ingestion_timestamp", F.lit(load_time)
        )
        ingestion_log.append(CAPTURES.conform(hits), new_files)
    return warehouse.read(CAPTURES)


def append_new_captures(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Deduplicate the captures and append those not yet in the bronze table. Returns the stored table.

    Payloads are compared by their SHA-256 digest, so the stored documents are never shuffled.
    """
    dedup_key = [
        F.sha2("raw_payload", 256).alias("digest"),
        "tribunal_origem",
        "ingestion_timestamp",
    ]
    append_new_rows(
        CAPTURES.conform(captures), warehouse.location(CAPTURES.name), dedup_key
    )
    return warehouse.read(CAPTURES)
