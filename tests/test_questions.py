"""Test the published report, appeal verdicts, and the error bounds of the approximate profiles."""

import math
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest

from caseflow.plans.questions import queries
from caseflow.plans.questions.profiles import DURATIONS
from caseflow.plans.questions.relief import classify_rulings
from caseflow.plans.questions.report import (
    ANSWERS,
    QuestionUnavailableError,
    run_question,
)
from caseflow.plans.silver.movements import clean_movements
from caseflow.sql_specs import get_spec_sql, prepend_spec_ctes
from tests.builders import (
    date_after_filing,
    make_case,
    make_case_number,
    append_input_tables,
    create_dataframe,
    make_movement,
)
from tests.comparison import connect_duckdb, run_sql, tuples


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_report_contains_all_measures_for_every_question(spark, odd_dir):
    expected = {}
    for question, answer in ANSWERS.items():
        table = run_sql(connect_duckdb(odd_dir), get_spec_sql(question))
        measures = [
            field.name
            for field in table.schema
            if field.type in (pa.int32(), pa.int64(), pa.float64())
        ]
        for row in table.to_pylist():
            group = row.get(answer.key, "all")
            label = {None: "null", True: "true", False: "false"}.get(group, group)
            expected |= {
                (question, label, measure): row[measure] for measure in measures
            }
    report_rows = queries.question_report(spark, odd_dir).collect()
    assert len(report_rows) == len(expected)
    assert {report_row[:3]: report_row.valor for report_row in report_rows} == expected


def test_stored_mart_returns_answers_in_published_order_without_source_data(
    spark, odd_dir, warehouse, tmp_path
):
    with pytest.raises(QuestionUnavailableError, match="no mart is stored"):
        run_question(warehouse, "grant_duration")
    published_rows = tuples(queries.question_report(spark, odd_dir, warehouse.root))
    with pytest.raises(QuestionUnavailableError, match="unknown question 'why'"):
        run_question(warehouse, "why")

    files_before = sorted(tmp_path.rglob("*"))
    answers_df = queries.ask_stored_mart(spark, str(tmp_path / "gone"), warehouse.root)
    assert tuples(answers_df.drop("posicao")) == published_rows
    assert sorted(tmp_path.rglob("*")) == files_before

    rows = sorted(answers_df.collect(), key=lambda row: row.posicao)
    unit_type_rows = [
        row
        for row in rows
        if (row.question, row.measure) == ("unit_type_contrast", "total_rj")
    ]
    assert [(row.posicao, row.grupo) for row in unit_type_rows] == [
        (1, "null"),
        (2, "false"),
        (3, "true"),
    ]
    outcomes = [
        (-row.valor, row.grupo)
        for row in rows
        if (row.question, row.measure) == ("duration_by_outcome", "n")
    ]
    assert len(outcomes) > 2 and outcomes == sorted(outcomes)


def test_reversal_rate_requires_denial_evidence_and_separates_recorded_from_inferred_verdicts(
    spark, tmp_path
):
    granted_case = make_case_number(1)
    denied_case = make_case_number(2)
    case_rows = [make_case(granted_case), make_case(denied_case)]
    movement_rows = [
        make_movement(granted_case, 5, name="Indefere o requerimento"),
        make_movement(granted_case, 30, 12444),
    ]
    movement_rows += [
        make_movement(granted_case, 100, 456),
        make_movement(denied_case, 9, name="Inicial indeferida"),
    ]
    movement_rows += [make_movement(denied_case, 200, 12444)]
    # Each appeal is (recovery case number root, filing day, rulings, discharge day).
    appeals = [
        (1, 40, [(70, 239), (71, 22011)], 80),
        (1, 40, [], 70),
        (1, 121, [], None),
        (1, 29, [], 70),
        (2, 10, [(50, 239), (70, 237), (70, 237)], None),
        (2, 99, [], 110),
        (2, 9, [], 109),
        (2, 100, [(150, 238)], None),
        (2, -1, [], None),
    ]
    ruling_rows = []
    for serial, (root, filing_day, ruling_events, discharge_day) in enumerate(
        appeals, 11
    ):
        case_number = make_case_number(serial, root)
        case_rows.append(make_case(case_number, 202, date_after_filing(filing_day)))
        ruling_rows += [
            make_movement(case_number, day, code) for day, code in ruling_events
        ]
        movement_rows += (
            [make_movement(case_number, discharge_day, 22)] if discharge_day else []
        )

    data_dir = append_input_tables(
        tmp_path,
        court_cases=case_rows,
        case_movements=movement_rows,
        appeal_rulings=ruling_rows,
    )
    assert tuples(queries.appeal_reversal_rate(spark, data_dir)) == [
        ("deferimento", 2, 1, 0, 0.0, 1, 1, 100.0),
        ("indeferimento", 3, 1, 1, 100.0, 2, 1, 50.0),
        ("outra_decisao", 1, 0, 0, None, 0, 0, None),
        ("sem_decisao", 2, 1, 1, 100.0, 0, 0, None),
        ("sem_vinculo", 1, 0, 0, None, 0, 0, None),
    ]


def test_relief_classification_matches_whole_words_and_prioritises_negation(spark):
    denials = [
        "Liminar indeferida",
        "Tutela NÃO foi concedida",
        "Não-Concessão de liminar",
        "Negada a tutela",
    ]
    grants = ["Liminar deferida", "Concedida a Tutéla", "Defiro as liminares"]
    rows = [
        make_movement(name, 0, name=name)
        for name in [*denials, *grants, "Tutela vista", "Reunião preliminar"]
    ]
    rows.append(
        make_movement(
            "complement",
            0,
            name="Liminar",
            complementos=[{"descricao": "não concedida"}],
        )
    )
    cleaned_df = clean_movements(create_dataframe(spark, "case_movements", rows))
    actual = {
        case_number: (is_denied, is_granted)
        for case_number, is_denied, is_granted in tuples(classify_rulings(cleaned_df))
    }
    expected = dict.fromkeys([*denials, "complement"], (True, False)) | dict.fromkeys(
        grants, (False, True)
    )
    assert actual == expected | {"Tutela vista": (False, False)}


def assert_percentiles_are_close(
    result_df, sorted_values_sql: str, data_dir: str, accuracy: int
) -> None:
    values_by_group = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir)
        .sql(prepend_spec_ctes(sorted_values_sql))
        .fetchall()
    }
    rows = result_df.collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row[:2]]
        assert row.n == len(values)
        assert row.p25 <= row.p50 <= row.p90
        for quantile, value in {0.25: row.p25, 0.5: row.p50, 0.9: row.p90}.items():
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            rank_tolerance = row.n / accuracy + 1
            assert first_rank <= last_rank
            assert (
                first_rank - rank_tolerance
                <= math.ceil(quantile * row.n)
                <= last_rank + rank_tolerance
            )


def test_duration_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""SELECT classe_codigo, medida, list(days ORDER BY days)
                FROM case_mart UNPIVOT (days FOR medida IN ({", ".join(DURATIONS)})) WHERE days >= 0 GROUP BY ALL"""
    assert_percentiles_are_close(
        queries.approx_duration_percentiles(spark, data_dir),
        exact_sql,
        data_dir,
        10_000,
    )


def test_movement_timing_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = """SELECT classe_codigo, movimento_codigo, list_sort(list(data_movimento - data_ajuizamento))
               FROM cleaned_movements JOIN court_cases USING (numero_processo)
               WHERE movimento_codigo IS NOT NULL AND data_movimento - data_ajuizamento IS NOT NULL GROUP BY ALL"""
    assert_percentiles_are_close(
        queries.approx_movement_timing(spark, data_dir), exact_sql, data_dir, 1000
    )


def test_approx_active_case_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """SELECT tribunal_origem, year(data_movimento) AS ano, count(*), count(DISTINCT numero_processo)
               FROM cleaned_movements WHERE data_movimento IS NOT NULL GROUP BY tribunal_origem, ROLLUP (ano)"""
    counts_by_group = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(prepend_spec_ctes(exact_sql)).fetchall()
    }
    rows = queries.approx_active_cases(spark, data_dir).collect()
    assert len(rows) == len(counts_by_group)
    within_tolerance_count = 0
    for row in rows:
        movement_count, case_count = counts_by_group[row[:2]]
        assert row.movimentos == movement_count
        assert abs(row.processos_aprox - case_count) <= max(0.15 * case_count, 4)
        within_tolerance_count += abs(row.processos_aprox - case_count) <= max(
            0.05 * case_count, 2
        )
    assert within_tolerance_count >= 0.95 * len(rows)
