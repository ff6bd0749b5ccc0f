"""Entry points that run each streaming job over all available data in an input directory.

Reusing a ``location`` resumes the job from its checkpoint. If it is omitted, the job starts from
scratch in the shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.inputs import read_input, stream_input
from caseflow.storage.workspace import create_unique_path
from caseflow.streaming.documents import CaseUpsertJob, PageIngestionJob
from caseflow.streaming.movements import (
    CaseStatusJob,
    MilestoneFeedJob,
    MonthlyActivityJob,
)


def stream_pages_to_bronze(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the documents of each valid search response exactly once."""
    stream_job = PageIngestionJob(
        spark, location or create_unique_path(spark, "page-landing")
    )
    return stream_job.catch_up(stream_input(spark, data_dir, "search_pages"))


def stream_case_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert captures into one current, typed row per case, regardless of arrival order."""
    stream_job = CaseUpsertJob(
        spark, location or create_unique_path(spark, "case-upsert")
    )
    return stream_job.catch_up(stream_input(spark, data_dir, "case_captures"))


def stream_milestone_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Classify incoming movements and publish each new milestone exactly once."""
    stream_job = MilestoneFeedJob(
        spark, location or create_unique_path(spark, "milestone-feed")
    )
    return stream_job.catch_up(stream_input(spark, data_dir, "case_movements"))


def stream_case_status(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update each case's grant, outcome and stay period."""
    cases = read_input(spark, data_dir, "court_cases")
    stream_job = CaseStatusJob(
        spark, location or create_unique_path(spark, "case-status"), cases
    )
    return stream_job.catch_up(stream_input(spark, data_dir, "case_movements"))


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update monthly movement counts per court, including late-arriving data."""
    stream_job = MonthlyActivityJob(
        spark, location or create_unique_path(spark, "monthly-activity")
    )
    return stream_job.catch_up(stream_input(spark, data_dir, "case_movements"))
