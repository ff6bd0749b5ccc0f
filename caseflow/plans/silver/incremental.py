"""Update the case table incrementally by upserting batches of captures."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import to_utc_date, in_utc_date_range
from caseflow.operators.concurrency import run_concurrently
from caseflow.plans.silver import tables
from caseflow.plans.silver.cases import (
    CAPTURE_RANK_COLUMNS,
    HEADER_RANK_COLUMNS,
    parse_cases,
    get_latest_captures,
)
from caseflow.plans.silver.documents import filter_invalid_captures, validate_captures
from caseflow.sources.schemas import MOVEMENT, PLACEHOLDER_STRUCT
from caseflow.storage.batches import BatchTable, KeyedTable
from caseflow.storage.workspace import materialize

CASE_COLUMNS = {
    **tables.FLAT_CASE_COLUMNS,
    "ingestion_timestamp": "timestamp",
    "qtd_versoes": "int",
}

_KEY = "numero_processo"

# Stored with each case, so that a later capture can be ranked against it.
_RANK_COLUMNS = {
    "doc_id": "string",
    "raw_payload": "string",
    "payload_digest": "binary",
}


class CaseStore:
    """Store for the current state of each case and the quarantined captures, under one directory.

    ``with_movements`` also stores each case's typed movements.
    """

    def __init__(
        self, spark: SparkSession, location: str, with_movements: bool = False
    ):
        self._spark = spark
        self._movement = MOVEMENT if with_movements else PLACEHOLDER_STRUCT
        self._columns = CASE_COLUMNS | (
            {"movimentos": tables.CASES.columns["movimentos"]} if with_movements else {}
        )
        self._cases = KeyedTable(
            spark, f"{location}/cases", self._columns | _RANK_COLUMNS, _KEY
        )
        self._quarantine = BatchTable(
            spark, f"{location}/quarantine", tables.QUARANTINE.columns
        )

    def merge(self, captures: DataFrame, batch_name: str) -> None:
        """Insert new cases, update those with a higher-ranked capture, and quarantine invalid captures.

        Only changed cases are written. The merge is idempotent per batch name: an already merged
        batch is skipped, and an interrupted one is completed.
        """
        if self._cases.has(batch_name) and self._quarantine.has(batch_name):
            return
        validated = validate_captures(captures)
        run_concurrently(
            self._spark,
            [
                lambda: self._merge_cases(validated, batch_name),
                lambda: self._quarantine.append(
                    filter_invalid_captures(validated), batch_name
                ),
            ],
        )

    def cases(self) -> DataFrame:
        """Return one row per case; ``qtd_versoes`` counts the batches that inserted or updated it."""
        return self._cases.read().select(*self._columns)

    def changed_by(self, batch_name: str) -> DataFrame:
        """Return the cases that a batch inserted or updated, as of that batch."""
        return self._cases.written_by(batch_name).select(*self._columns)

    def batches(self) -> list[str]:
        """Return the names of the batches merged into the case table, oldest first."""
        return self._cases.applied()

    def compact(self) -> None:
        """Compact the accumulated case batches into one."""
        self._cases.compact()

    def quarantine(self) -> DataFrame:
        """Return the invalid captures from all batches."""
        return self._quarantine.read()

    def _merge_cases(self, validated: DataFrame, batch_name: str) -> None:
        if self._cases.has(batch_name):
            return
        incoming = get_latest_captures(validated).withColumn(
            "payload_digest", F.unhex(F.sha2("raw_payload", 256))
        )
        if self._cases.is_new():
            changes = incoming.withColumn("qtd_versoes", F.lit(1))
        else:
            changes = self._outranking(materialize(incoming))
        self._cases.upsert(parse_cases(changes, self._movement), batch_name)

    def _outranking(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming captures that are new cases or outrank the stored capture, with their version number.

        Payloads make up most of the table's size, so a stored payload is read only to break a tie with
        a different payload. Identical payloads are detected by their digest.
        """
        header = F.struct(*HEADER_RANK_COLUMNS)
        court = F.struct("tribunal_origem")
        rank = F.struct(*CAPTURE_RANK_COLUMNS)
        metadata = F.struct(
            header.alias("header"),
            "payload_digest",
            court.alias("court"),
            "qtd_versoes",
        )
        stored = materialize(
            self._cases.fetch(incoming).select(_KEY, metadata.alias("stored"))
        )
        joined = incoming.join(stored, _KEY, "left")
        same_header = header == F.col("stored.header")
        same_payload = F.expr("payload_digest <=> stored.payload_digest")
        stored_ranks = self._cases.fetch(
            joined.filter(same_header & ~same_payload)
        ).select(_KEY, rank.alias("stored_rank"))
        should_upsert = (
            F.when(F.isnull("stored"), True)
            .when(~same_header, header > F.col("stored.header"))
            .when(same_payload, court > F.col("stored.court"))
            .otherwise(rank > F.col("stored_rank"))
        )
        changes = joined.join(stored_ranks, _KEY, "left").filter(should_upsert)
        return changes.withColumn(
            "qtd_versoes", F.expr("coalesce(stored.qtd_versoes, 0) + 1")
        )


def split_into_quarterly_batches(
    captures: DataFrame,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a named batch per UTC ingestion quarter, oldest first, then one for any rows with a null timestamp."""
    quarters = captures.select(
        F.trunc(to_utc_date("ingestion_timestamp"), "quarter").alias("start")
    ).distinct()
    bounds = quarters.selectExpr("start", "add_months(start, 3) AS end").collect()
    for start, end in sorted(bounds, key=lambda quarter: quarter.start or date.max):
        if start is None:
            yield "undated", captures.filter("ingestion_timestamp IS NULL")
        else:
            yield f"quarter-{start}", captures.filter(
                in_utc_date_range("ingestion_timestamp", start, end)
            )
