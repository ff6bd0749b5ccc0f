"""Tests that streaming output matches a single-batch run regardless of micro-batch boundaries or restarts."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from caseflow.sources.inputs import read_input, stream_input
from caseflow.sql_specs import get_spec_sql
from caseflow.streaming.documents import CaseUpsertJob, PageIngestionJob
from caseflow.streaming.movements import (
    CaseStatusJob,
    MilestoneFeedJob,
    MonthlyActivityJob,
)
from tests.builders import append_input_tables
from tests.comparison import assert_tables_equal, connect_duckdb, run_sql
from tests.odd_tables import generate_edge_case_tables

STREAM_JOBS = {
    "stream_pages_to_bronze": (PageIngestionJob, "search_pages"),
    "stream_case_upsert": (CaseUpsertJob, "case_captures"),
    "stream_milestone_feed": (MilestoneFeedJob, "case_movements"),
    "stream_case_status": (CaseStatusJob, "case_movements"),
    "stream_monthly_activity": (MonthlyActivityJob, "case_movements"),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, tmp_path, name
):
    job_class, table_name = STREAM_JOBS[name]
    inputs = generate_edge_case_tables(seed=3)
    input_dir = tmp_path / "input"
    data_dir = append_input_tables(
        input_dir,
        court_cases=inputs["court_cases"],
        **{table_name: inputs[table_name][0::3]}
    )

    def create_job():
        static_inputs = (
            [read_input(spark, data_dir, "court_cases")]
            if job_class is CaseStatusJob
            else []
        )
        return job_class(spark, str(tmp_path / "job"), *static_inputs)

    def apply_batch_then_fail(batch_df, batch_id):
        create_job().apply_batch(batch_df, batch_id)
        raise RuntimeError("the job was stopped")

    failing_job = create_job()
    with patch.object(failing_job, "apply_batch", apply_batch_then_fail):
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            failing_job.catch_up(stream_input(spark, data_dir, table_name))

    append_input_tables(input_dir, **{table_name: inputs[table_name][1::3]})
    append_input_tables(input_dir, **{table_name: inputs[table_name][2::3]})
    result_df = create_job().catch_up(
        stream_input(spark, data_dir, table_name, max_files_per_batch=1)
    )

    assert len(list((tmp_path / "job/_checkpoint/commits").glob("[0-9]*"))) == 3
    json_columns = ("raw_payload",) if job_class is PageIngestionJob else ()
    assert_tables_equal(
        result_df, run_sql(connect_duckdb(data_dir), get_spec_sql(name)), json_columns
    )
