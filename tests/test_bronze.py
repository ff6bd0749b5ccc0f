"""Tests for bronze ingestion: response selection, restarts, the quality gate, pagination and page files.

All responses, including the truncated ones, are synthetic.
"""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from caseflow.operators.gates import QualityGateError
from caseflow.plans.bronze import load, paging, quality, queries
from caseflow.plans.bronze.fetch_audit import find_resume_cursors
from caseflow.plans.bronze.responses import with_document_ids
from caseflow.sources.page_files import build_page_file_inventory
from caseflow.storage import appends
from tests.builders import (
    capture,
    append_input_tables,
    make_document,
    create_dataframe,
    parse_utc_timestamp,
    make_search_page,
    make_response,
)
from tests.comparison import tuples

COMPLEMENT_RUN = {"run_kind": "complement"}


def get_case_numbers(captures_df) -> list[str]:
    return [
        case_number
        for (case_number,) in tuples(with_document_ids(captures_df), "numero_processo")
    ]


def test_full_load_uses_first_valid_response_per_page(spark, warehouse):
    extra_field_doc = make_document("a", extra={"kept": [1.5, None, "é"]})
    responses = [
        make_response(
            1, 1, 1, make_search_page(make_document("refused")), http_status=429
        ),
        make_response(2, 1, 1, make_search_page(make_document("cut off"))[:-1]),
        make_response(3, 1, 1, make_search_page(extra_field_doc)),
        make_response(3, 1, 1, make_search_page(extra_field_doc)),
        make_response(4, 1, 1, make_search_page(make_document("second answer"))),
        make_response(5, 1, 2, None, http_status=None),
        make_response(
            6, 2, 1, make_search_page(make_document("other kind")), **COMPLEMENT_RUN
        ),
    ]
    for _ in range(2):
        (stored_row,) = (
            load.load_full_runs(
                warehouse, create_dataframe(spark, "search_pages", responses)
            )
            .toArrow()
            .to_pylist()
        )
        assert json.loads(stored_row["raw_payload"]) == extra_field_doc
        assert (stored_row["tribunal_origem"], stored_row["ingestion_timestamp"]) == (
            "TJAA",
            parse_utc_timestamp("2026-01-01T00:05"),
        )


def test_row_count_mismatch_reports_affected_courts(spark):
    stored_df = create_dataframe(
        spark, "case_captures", [capture("{}"), capture("{}", court="TJBB")]
    )
    with pytest.raises(QualityGateError) as exc_info:
        load.verify_row_counts(stored_df, {"TJAA": 1, "TJCC": 2, "TJDD": 0})
    assert exc_info.value.checks == [
        "TJBB has 1 rows for 0 hits",
        "TJCC has 0 rows for 2 hits",
    ]


def read_parquet_bytes(warehouse) -> dict[Path, bytes]:
    table_dir = Path(warehouse.location(load.CAPTURES.name).removeprefix("file:"))
    return {path: path.read_bytes() for path in table_dir.glob("*.parquet")}


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_interrupted_complement_load_resumes_idempotently(
    spark, warehouse, tmp_path, moves_before_the_stop
):
    full_response = make_response(1, 1, 1, make_search_page(make_document("a")))
    complement_response = make_response(
        2,
        2,
        1,
        make_search_page(make_document("a"), make_document("b"), make_document("b")),
        **COMPLEMENT_RUN,
    )
    duplicate_page_response = make_response(
        3, 1, 1, make_search_page(make_document("late")), **COMPLEMENT_RUN
    )
    data_dir = append_input_tables(
        tmp_path / "input",
        search_pages=[full_response, complement_response, duplicate_page_response],
    )
    queries.bronze_full_load(spark, data_dir, warehouse.root)
    load.append_new_captures(
        warehouse,
        create_dataframe(
            spark, "case_captures", [capture(make_document("other source"))]
        ),
    )
    files_before = read_parquet_bytes(warehouse)
    allowed_moves = [appends.move] * moves_before_the_stop

    with patch.object(
        appends, "move", lambda *paths: allowed_moves.pop()(*paths)
    ), pytest.raises(IndexError):
        queries.bronze_complement_load(spark, data_dir, warehouse.root)
    for _ in range(2):
        report_df = queries.bronze_complement_load(spark, data_dir, warehouse.root)
        assert get_case_numbers(warehouse.read(load.CAPTURES)) == [
            "a",
            "a",
            "b",
            "b",
            "other source",
        ]
    assert tuples(report_df, "rows_before", "rows_added") == [(5, 0)]
    assert files_before.items() < read_parquet_bytes(warehouse).items()
    assert all(
        pq.read_schema(path).names == list(load.CAPTURES.columns)
        for path in read_parquet_bytes(warehouse)
    )


def test_each_landing_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    partition_dir = tmp_path / "landing area" / "tribunal=tjçç"
    partition_dir.mkdir(parents=True)
    warehouse.overwrite(
        load.CAPTURES,
        create_dataframe(spark, "case_captures", [capture(None, None, None)]),
    )
    daily_batches = [
        {},
        {
            "page [1] 5%.json": make_search_page(make_document("a"), make_document("a"))
            + "\n"
            + make_search_page(make_document("b")),
            "2.json": "<html>",
        },
        {
            "3.json": make_search_page(make_document("a")),
            "2.json": make_search_page(make_document("changed too late")),
        },
        {},
    ]
    for day, files in enumerate(daily_batches, 1):
        for name, body in files.items():
            (partition_dir / name).write_text(body)
        stored_df = load.append_page_files(
            warehouse, str(partition_dir.parent), parse_utc_timestamp(f"2026-09-0{day}")
        )
    ingested_df = with_document_ids(stored_df).selectExpr(
        "day(ingestion_timestamp)", "tribunal_origem", "numero_processo"
    )
    assert tuples(ingested_df) == [
        (None, None, None),
        (2, "TJÇÇ", "a"),
        (2, "TJÇÇ", "a"),
        (2, "TJÇÇ", "b"),
        (3, "TJÇÇ", "a"),
    ]


def test_appends_only_captures_that_differ_in_any_column(spark, warehouse):
    existing_rows = [capture(make_document("a")), capture(None, None, None)]
    new_rows = [
        capture(make_document("a"), court=None),
        capture(make_document("a"), "2026-02-01"),
        capture("", None, None),
    ]
    warehouse.overwrite(
        load.CAPTURES, create_dataframe(spark, "case_captures", existing_rows * 2)
    )
    stored_df = load.append_new_captures(
        warehouse,
        create_dataframe(spark, "case_captures", (existing_rows + new_rows) * 2),
    )
    assert tuples(stored_df) == tuples(
        create_dataframe(spark, "case_captures", existing_rows * 2 + new_rows)
    )


@pytest.mark.parametrize(
    "rows, dropped, failed",
    [
        ([capture("[]"), capture("{}")], [], ["invalid_payloads"]),
        ([capture(None)], [], ["null_rows", "invalid_payloads"]),
        ([capture("{}")], ["tribunal_origem"], ["schema_ok", "null_rows"]),
    ],
)
def test_quality_gate_reports_all_failed_checks(spark, rows, dropped, failed):
    with pytest.raises(QualityGateError) as exc_info:
        quality.enforce_quality_gate(
            quality.build_quality_report(
                create_dataframe(spark, "case_captures", rows).drop(*dropped)
            )
        )
    assert exc_info.value.checks == failed


def test_run_resumes_at_first_missing_page(spark):
    responses = [
        make_response(
            1, 1, 1, make_search_page(make_document("a"), make_document("b"))
        ),
        make_response(2, 1, 2, None, http_status=503),
        make_response(3, 1, 3, make_search_page(make_document("c"))),
        make_response(4, 2, 1, None, http_status=None),
        make_response(5, 3, 1, make_search_page()),
    ]
    assert tuples(
        find_resume_cursors(create_dataframe(spark, "search_pages", responses * 2))
    ) == [
        (1, "TJAA", 2, 1, 2, "doc-b", 200),
        (2, "TJAA", 1, 1, None, None, None),
    ]


def test_cursor_pagination_matches_assigned_pages(spark):
    rows = [
        (court, f"t{index // 4}", f"d{9 - index}")
        for court in ("TJAA", "TJBB")
        for index in range(7)
    ]
    keys_df = create_dataframe(
        spark, "tribunal_origem string, source_ts string, doc_id string", rows
    )
    paginated_rows = (
        paging.assign_pages(keys_df, page_size=3)
        .filter("tribunal_origem = 'TJBB'")
        .orderBy("posicao")
        .collect()
    )
    cursor = None
    for page_no in (1, 2, 3):
        expected = [row for row in paginated_rows if row.page_no == page_no]
        assert paging.get_next_page(keys_df, "TJBB", cursor, page_size=3).collect() == [
            row[:3] for row in expected
        ]
        assert [row for row in expected if row.is_cursor] == expected[-1:]
        cursor = expected[-1].source_ts, expected[-1].doc_id
    assert paging.get_next_page(keys_df, "TJBB", cursor, page_size=3).isEmpty()


@pytest.mark.parametrize("page_per_file", [False, True])
def test_page_file_inventory_derives_court_from_partition_directory(
    spark, tmp_path, page_per_file
):
    body = json.loads(
        make_search_page(
            make_document("a", classe={"codigo": "129"}, movimentos=[{}, None]),
            make_document(None),
        )
    )
    body["hits"]["hits"].append({"sort": [3]})
    partition_dir = tmp_path / "tribunal=tjaa"
    partition_dir.mkdir()
    (partition_dir / "good.json").write_text(
        json.dumps(body, indent=1 if page_per_file else None)
    )
    (partition_dir / "empty.json").write_text(make_search_page())
    (partition_dir / "garbled.json").write_text("<html>")
    assert tuples(build_page_file_inventory(spark, str(tmp_path), page_per_file)) == [
        ("TJAA", "doc-None", None, None, 0, 2),
        ("TJAA", "doc-a", "a", None, 2, 1),
    ]
