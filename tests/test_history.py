"""Test that the versioned mart matches a full rebuild after each load and recovers from failed loads."""

from itertools import groupby

import pytest

from caseflow.plans.gold.history import MartHistory
from caseflow.plans.gold.queries import versioned_mart_refresh
from caseflow.sql_specs import get_spec_sql
from tests.builders import capture, make_case_number, make_document, create_dataframe
from tests.comparison import (
    assert_tables_equal,
    connect_duckdb,
    replace_input_tables,
    run_sql,
    tuples,
)


def test_versions_match_changes_between_full_rebuilds(spark, odd_dir, tmp_path):
    versions = tuples(versioned_mart_refresh(spark, odd_dir, str(tmp_path)))
    snapshots_by_case = {}
    load_filters = [
        "ingestion_timestamp < '2026-04-01'",
        "ingestion_timestamp < '2026-07-01'",
        "true",
    ]
    for load_id, load_filter in enumerate(load_filters, 1):
        connection = connect_duckdb(odd_dir)
        replace_input_tables(
            connection, case_captures=f"FROM case_captures WHERE {load_filter}"
        )
        replace_input_tables(
            connection,
            court_cases="FROM captured_cases",
            case_movements="FROM captured_movements",
        )
        rebuilt_mart = run_sql(connection, get_spec_sql("case_mart"))
        assert_tables_equal(
            MartHistory(spark, str(tmp_path)).mart(after_load=load_id), rebuilt_mart
        )
        for row in rebuilt_mart.to_pylist():
            snapshots_by_case.setdefault(row["numero_processo"], {})[load_id] = tuple(
                row.values()
            )

    spans = [
        (row, list(loads))
        for rows in snapshots_by_case.values()
        for row, loads in groupby(rows, rows.get)
    ]
    assert len(versions) == len(spans)
    assert set(versions) == {
        (*row, loads[0], loads[-1] + 1 if loads[-1] < 3 else None)
        for row, loads in spans
    }


def test_load_updates_related_cases_and_failed_load_leaves_mart_unchanged(
    spark, tmp_path, stopping_at
):
    def make_case_capture(
        serial: int, class_code: int, unit_code: int, unit_name: str, ingested_at: str
    ) -> dict:
        fields = {
            "classe": {"codigo": class_code},
            "orgaoJulgador": {"codigo": unit_code, "nome": unit_name},
        }
        return capture(
            make_document(make_case_number(serial, root=1), **fields), ingested_at
        )

    first_batch = [
        make_case_capture(1, 129, 1, "Vara Geral", "2026-01-01"),
        make_case_capture(2, 111, 1, "Vara Empresarial", "2026-01-01"),
    ]
    second_batch_df = create_dataframe(
        spark,
        "case_captures",
        [make_case_capture(2, 114, 2, "Vara Empresarial", "2026-02-01"), capture(None)],
    )
    history = MartHistory(spark, str(tmp_path))
    history.take_in(create_dataframe(spark, "case_captures", first_batch), 1)
    mart_before = tuples(history.mart())
    with stopping_at(MartHistory, "_affected_rows"):
        history.take_in(second_batch_df, 2)
    assert tuples(history.mart()) == mart_before
    with pytest.raises(ValueError, match="load 2 was interrupted"):
        history.take_in(second_batch_df, 3)

    for _ in range(2):
        MartHistory(spark, str(tmp_path)).take_in(second_batch_df, 2)
    recovery_df = history.versions().filter("classe_codigo = 129")
    assert tuples(
        recovery_df,
        "carga_inicio",
        "carga_fim",
        "eh_especializada",
        "qtd_habilitacoes",
        "qtd_impugnacoes",
    ) == [
        (1, 2, True, 1, 0),
        (2, None, False, 0, 1),
    ]
    assert tuples(history.store.quarantine(), "reason") == [("null_payload",)]
