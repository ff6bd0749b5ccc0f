"""Test the pipeline from search responses to the published report, including the CLI and resuming interrupted runs."""

import re
from unittest.mock import patch

import pytest

from caseflow import cli
from caseflow.operators.gates import QualityGateError
from caseflow.plans import refresh
from caseflow.plans.bronze import load
from caseflow.plans.gold.tables import MART
from caseflow.plans.silver.tables import QUARANTINE
from caseflow.sql_specs import get_spec_sql
from tests.builders import capture, make_document, create_dataframe, make_search_page
from tests.comparison import (
    assert_tables_equal,
    collect_by_key,
    connect_duckdb,
    replace_input_tables,
    run_sql,
)


def build_mart_from_responses(data_dir: str):
    connection = connect_duckdb(data_dir)
    replace_input_tables(
        connection, case_captures="SELECT * EXCLUDE (run_kind) FROM landed_captures"
    )
    replace_input_tables(
        connection,
        court_cases="FROM captured_cases",
        case_movements="FROM captured_movements",
    )
    return run_sql(connection, get_spec_sql("case_mart"))


def test_interrupted_refresh_resumes_without_rebuilding_completed_layers(
    spark, sample_dir, warehouse, stopping_at
):
    with stopping_at(refresh, "build_gold"):
        refresh.refresh(warehouse, sample_dir)
    row_counts = refresh.refresh(warehouse, sample_dir)

    expected = build_mart_from_responses(sample_dir)
    assert set(row_counts) == {spec.name for spec in refresh.LAYERS["gold"].tables}
    assert row_counts[MART.name] == expected.num_rows
    assert_tables_equal(warehouse.read(MART), expected)

    history = collect_by_key(warehouse.read(refresh.LOAD_HISTORY), "table_name")
    assert {*history, refresh.LOAD_HISTORY.name} == set(refresh.TABLES)
    assert history[MART.name].row_count == expected.num_rows


def test_failed_bronze_quality_gate_blocks_silver_layer(spark, empty_dir, warehouse):
    invalid_df = create_dataframe(spark, "case_captures", [capture(None)])
    with patch.object(
        load, "append_complement_runs", return_value=invalid_df
    ), pytest.raises(QualityGateError):
        refresh.refresh(warehouse, empty_dir)
    assert (
        cli.main(
            [
                "refresh",
                "--input",
                empty_dir,
                "--warehouse",
                warehouse.root,
                "--layer",
                "silver",
            ]
        )
        == 1
    )


def test_cli_builds_and_queries_warehouse(spark, odd_dir, warehouse, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert cli.main([*args, "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out

    assert cli.main(["ask", "grant_duration", "--warehouse", warehouse.root]) == 1
    run_cli("refresh", "--input", odd_dir)
    case_count = build_mart_from_responses(odd_dir).num_rows
    assert f"{case_count} cases" in run_cli(
        "sql", f"SELECT count(*) || ' cases' AS size FROM {MART.name}"
    )
    assert MART.column_comments["dias_stay_period"] in run_cli("describe", MART.name)
    assert re.findall(r"unit_type_effect_size\t(\w+)\tpares", run_cli("report")) == [
        "processamento",
        "duracao_total",
    ]
    assert re.search(
        "processamento.*duracao_total",
        run_cli("ask", "unit_type_effect_size"),
        re.DOTALL,
    )
    run_cli("sql", "SELECT * FROM dim_tempo", "--output", str(tmp_path / "days"))
    assert spark.read.parquet(str(tmp_path / "days")).count() == 12053
    assert cli.main(["check", "--warehouse", warehouse.root]) == 1

    (tmp_path / "landing/tribunal=tjnew").mkdir(parents=True)
    (tmp_path / "landing/tribunal=tjnew/1.json").write_text(
        make_search_page(make_document("a"))
    )
    assert "TJNEW" in run_cli("land", "--landing", str(tmp_path / "landing"))


def test_full_refresh_of_empty_input_returns_empty_mart(spark, empty_dir):
    assert_tables_equal(
        refresh.full_refresh(spark, empty_dir), build_mart_from_responses(empty_dir)
    )


def test_only_jobs_that_write_tables_accept_location_option(odd_dir, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "payload_quarantine",
                "--input",
                odd_dir,
                "--location",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (tmp_path / QUARANTINE.name).is_dir()
    with pytest.raises(SystemExit, match="stores no tables"):
        cli.main(
            ["run", "capture_summary", "--input", odd_dir, "--location", str(tmp_path)]
        )
