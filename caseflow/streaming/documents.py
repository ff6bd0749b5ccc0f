"""Streaming jobs that ingest search responses into the raw table and upsert captures into current cases."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.bronze.responses import (
    filter_valid_responses,
    explode_hits,
    with_document_ids,
)
from caseflow.plans.silver.incremental import CaseStore
from caseflow.storage.appends import append_new_rows, read_append_table
from caseflow.streaming.base import StreamJob, format_batch_name


class PageIngestionJob(StreamJob):
    """Ingests the hits of each valid response exactly once, even with duplicate or late delivery."""

    SCHEMA = """response_id bigint, posicao int, tribunal_origem string, ingestion_timestamp timestamp,
                raw_payload string, doc_id string, numero_processo string"""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hits = explode_hits(filter_valid_responses(batch_df)).selectExpr(
            "response_id",
            "posicao",
            "tribunal_origem",
            "fetched_at AS ingestion_timestamp",
            "raw_payload",
        )
        append_new_rows(
            with_document_ids(hits),
            f"{self.location}/documents",
            identity=["response_id", "posicao"],
            within=batch_df.select("response_id"),
        )

    def table(self) -> DataFrame:
        return read_append_table(self.spark, f"{self.location}/documents", self.SCHEMA)


class CaseUpsertJob(StreamJob):
    """Upserts the highest-ranked capture of each case and quarantines invalid captures."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.store = CaseStore(spark, location)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df, format_batch_name(batch_id))

    def compact(self) -> None:
        self.store.compact()

    def table(self) -> DataFrame:
        # The version count depends on micro-batch boundaries, so exclude it from the output.
        return self.store.cases().drop("qtd_versoes")
