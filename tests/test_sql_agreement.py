"""Parity tests: every job with a SQL spec must return exactly the result of running that spec in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from caseflow.jobs import JOBS
from caseflow.sql_specs import list_spec_names, get_spec_sql
from tests.comparison import assert_tables_equal, connect_duckdb, run_sql

JOBS_WITH_SQL_SPEC = [name for name in JOBS if name in list_spec_names()]
JOBS_THAT_REWRITE_JSON = ("bronze_full_load", "stream_pages_to_bronze")


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_output_matches_sql_spec(name, data_dir, results):
    expected = run_sql(connect_duckdb(data_dir), get_spec_sql(name))
    json_columns = ("raw_payload",) if name in JOBS_THAT_REWRITE_JSON else ()
    assert_tables_equal(results[name].result(), expected, json_columns)
