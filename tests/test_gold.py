"""Tests for the gold layer: lifecycle rules, quality gates and incremental mart refresh."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from caseflow.domain import GrantSource
from caseflow.operators.gates import QualityGateError
from caseflow.plans.gold import build, quality, queries, tables
from caseflow.plans.gold.dimensions import get_court_units
from caseflow.plans.gold.incremental import MartStore
from caseflow.plans.gold.inputs import read_cases_and_events
from caseflow.plans.gold.lifecycle import build_case_timeline, lifecycle_fact
from caseflow.plans.silver.classification import find_milestone_events
from caseflow.sources.inputs import read_input
from caseflow.sql_specs import get_spec_sql
from caseflow.storage.files import CommitLog
from caseflow.storage.warehouse import Warehouse
from tests.builders import (
    date_after_filing,
    make_case,
    append_input_tables,
    create_dataframe,
    make_movement,
)
from tests.comparison import (
    assert_tables_equal,
    collect_by_key,
    connect_duckdb,
    replace_input_tables,
    run_sql,
    tuples,
)

ORDER = {"code": 11010}
GRANT = {"code": 12444}
DECREE = {"code": 202}
DISCHARGE = {"code": 22}
GRANT_WORDING = {"name": "Processamento"}
APPROVAL = {"name": "Homologado o plano"}
CLOSING = {"name": "Arquivamento"}

# Each scenario: (case movements by day offset from filing, expected timeline values).
CASE_SCENARIOS = {
    "no movements": (
        [],
        {
            "cenario_desfecho": "ativo",
            "ind_deferido": 0,
            "ind_stay_period_excedido_180d": 0,
        },
    ),
    "orders outside the window": (
        [(14, ORDER), (181, ORDER)],
        {"data_deferimento_rj": None},
    ),
    "order on the floor": (
        [(3, ORDER), (15, ORDER), (20, ORDER)],
        {"dias_ate_deferimento_rj": 15},
    ),
    "order on the ceiling": (
        [(180, ORDER)],
        {"fonte_deferimento": GrantSource.ROUTINE_ORDER},
    ),
    "wording beats earlier evidence": (
        [(20, ORDER), (30, GRANT), (40, GRANT_WORDING)],
        {"fonte_deferimento": GrantSource.WORDING, "dias_ate_deferimento_rj": 40},
    ),
    "grant before filing": ([(-5, GRANT)], {"dias_ate_deferimento_rj": -5}),
    "approval outranks an earlier decree": (
        [(10, GRANT), (191, DECREE), (300, APPROVAL)],
        {
            "cenario_desfecho": "homologacao_plano",
            "dias_stay_period": 181,
            "dias_stay_limite_superior": 290,
            "ind_stay_period_excedido_180d": 1,
        },
    ),
    "protection of the legal length": (
        [(10, GRANT), (190, APPROVAL)],
        {"ind_stay_period_excedido_180d": 0},
    ),
    "end before the grant": (
        [(50, GRANT), (40, DECREE)],
        {"dias_stay_period": None, "dias_tramitacao_total": 40},
    ),
    "closing before filing falls back to a discharge": (
        [(-9, CLOSING), (-3, DISCHARGE), (60, CLOSING), (70, DISCHARGE)],
        {
            "data_encerramento_processo": date_after_filing(70),
            "evento_fim": date_after_filing(-3),
        },
    ),
    "bankruptcy lasts until closing": (
        [(100, DECREE), (130, CLOSING)],
        {"dias_duracao_falencia": 30},
    ),
}


def build_milestone_events(spark, *rows):
    return find_milestone_events(create_dataframe(spark, "case_movements", rows))


@pytest.fixture(scope="module")
def timelines(spark):
    rows = [
        make_movement(scenario, day_offset, **fields)
        for scenario, (history, _) in CASE_SCENARIOS.items()
        for day_offset, fields in history
    ]
    cases_df = create_dataframe(
        spark, "court_cases", [make_case(scenario) for scenario in CASE_SCENARIOS]
    )
    return collect_by_key(
        build_case_timeline(
            cases_df.select("numero_processo", "data_ajuizamento"),
            build_milestone_events(spark, *rows, *rows),
        )
    )


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("gold")))
    build.build_gold(
        warehouse,
        *read_cases_and_events(spark, odd_dir),
        read_input(spark, odd_dir, "qa_baselines"),
    )
    return warehouse


@pytest.mark.parametrize("story", CASE_SCENARIOS)
def test_lifecycle(timelines, story):
    _, expected = CASE_SCENARIOS[story]
    assert {column: timelines[story][column] for column in expected} == expected


def test_court_unit_uses_most_frequent_name(spark):
    names_by_unit = {
        1: [None] * 3 + ["Vara Empresarial"] * 2 + ["A"],
        2: ["Vara de Falência", "Z empresarial"],
        3: [None],
    }
    rows = [
        make_case("", orgao_julgador_codigo=unit, orgao_julgador_nome=name)
        for unit in names_by_unit
        for name in names_by_unit[unit]
    ]
    units_df = get_court_units(create_dataframe(spark, "court_cases", rows))
    assert tuples(
        units_df,
        "orgao_julgador_codigo",
        "orgao_julgador_nome",
        "qtd_variantes_nome",
        "eh_especializada",
    ) == [
        (1, "Vara Empresarial", 2, True),
        (2, "Vara de Falência", 2, False),
        (3, None, 0, None),
    ]


@pytest.mark.parametrize(
    "name, spec",
    [
        ("class_dimension", tables.CLASSES),
        ("court_unit_dimension", tables.UNITS),
        ("case_dimension", tables.CASES),
        ("lifecycle_fact", tables.LIFECYCLE),
        ("incident_fact", tables.INCIDENTS),
        ("case_mart", tables.MART),
        ("baseline_regression", tables.QUALITY),
    ],
)
def test_gold_table_matches_sql_spec(built, odd_dir, name, spec):
    stored_df = built.read(spec).drop(tables.LOAD_TIME, "executado_em")
    assert_tables_equal(stored_df, run_sql(connect_duckdb(odd_dir), get_spec_sql(name)))


def test_data_dictionary_describes_every_stored_column(built):
    dictionary_df = built.read(tables.DICTIONARY)
    declared_columns = [
        (spec.name, *column) for spec in tables.DOCUMENTED for column in spec.dtypes
    ]
    assert tuples(dictionary_df.filter("comment <> ''").drop("comment")) == sorted(
        declared_columns
    )
    assert tuples(built.sizes([tables.CALENDAR, tables.DICTIONARY])) == [
        ("dim_tempo", 12053, 8),
        ("gold_data_dictionary", 98, 4),
    ]


def test_data_dictionary_needs_no_input_after_gold_build(spark, empty_dir, tmp_path):
    sizes = collect_by_key(
        queries.gold_build(spark, empty_dir, str(tmp_path)), "table_name"
    )
    assert (len(sizes), sizes["gold_base_analitica"][1:]) == (9, (0, 24))
    spark.sql(
        f"DROP TABLE {Warehouse(spark, str(tmp_path)).qualified(tables.MART.name)}"
    )
    assert (
        queries.data_dictionary(spark, str(tmp_path / "gone"), str(tmp_path)).count()
        == 98
    )


def test_applies_column_comments_to_input_tables(spark, tmp_path):
    data_dir = append_input_tables(
        tmp_path,
        column_notes=[
            (1, "court_cases", "assuntos", "Subjects."),
            (2, "other", "x", "Lost."),
        ],
    )
    report_df = queries.apply_column_comments(spark, data_dir)
    assert tuples(report_df, "status", "stored_comment") == [
        ("applied", "Subjects."),
        ("unknown_table", None),
    ]


def test_failed_lifecycle_quality_gate_preserves_existing_tables(
    spark, built, monkeypatch
):
    def build_invalid_fact(cases, days):
        return lifecycle_fact(cases, days).withColumn("dias_stay_period", F.lit(-1))

    sizes_before = tuples(built.sizes(tables.ALL))
    monkeypatch.setattr(build, "lifecycle_fact", build_invalid_fact)
    with pytest.raises(QualityGateError, match="stay_negativo"):
        build.load_star_schema(
            built,
            create_dataframe(spark, "court_cases", [make_case("a")]),
            build_milestone_events(spark),
            datetime.now(UTC),
        )
    assert tuples(built.sizes(tables.ALL)) == sizes_before


@pytest.mark.parametrize(
    "check, spec",
    [(quality.check_mart, tables.MART), (quality.check_incidents, tables.INCIDENTS)],
)
def test_duplicate_case_fails_grain_check(built, check, spec):
    stored_df = built.read(spec)
    with pytest.raises(QualityGateError, match="one row per case"):
        check(stored_df.union(stored_df.limit(1)))


def test_existing_metrics_are_not_appended_again(built):
    rows_before = tuples(built.read(tables.QUALITY))
    modified_df = built.read(tables.QUALITY).withColumn("valor", F.lit(-1.0))
    assert tuples(quality.append_missing_metrics(built, modified_df)) == rows_before


def test_baseline_check_fails_only_on_deviations(built):
    regression_df = built.read(tables.QUALITY)
    with pytest.raises(QualityGateError) as exc_info:
        quality.check_baseline(regression_df)
    assert exc_info.value.checks == ["rj_convolucoes"]
    quality.check_baseline(regression_df.filter("metrica <> 'rj_convolucoes'"))


def test_late_arriving_movements_update_and_invalidate_stored_milestones(
    spark, tmp_path, stopping_at
):
    cases_df = create_dataframe(
        spark,
        "court_cases",
        [make_case("moved"), make_case("reopened"), make_case("untouched")],
    )
    initial_events_df = build_milestone_events(
        spark,
        make_movement("moved", 40, **ORDER),
        make_movement("reopened", 50, **CLOSING),
    )
    late_events_df = build_milestone_events(
        spark,
        make_movement("moved", 90, **GRANT),
        make_movement("reopened", -1, **CLOSING),
        make_movement("x", 1, **GRANT),
    )
    MartStore(spark, str(tmp_path)).build(cases_df, initial_events_df)
    with stopping_at(CommitLog, "record"):
        MartStore(spark, str(tmp_path)).take_in(late_events_df, "late")

    store = MartStore(spark, str(tmp_path))
    columns = ("numero_processo", "dias_distribuicao_processamento", "cenario_desfecho")
    assert tuples(store.read(), *columns)[:2] == [
        ("moved", 40, "ativo"),
        ("reopened", None, "encerramento"),
    ]
    for batch_id in ("late", "late", "late under another name"):
        store.take_in(late_events_df, batch_id)
    store.build(cases_df, initial_events_df)
    assert tuples(store.read(), *columns) == [
        ("moved", 90, "ativo"),
        ("reopened", None, "ativo"),
        ("untouched", None, "ativo"),
    ]


def test_resumed_refresh_matches_full_rebuild_and_flags_changed_rows(
    spark, odd_dir, tmp_path, stopping_at
):
    with stopping_at(queries, "with_change_flag"):
        queries.mart_refresh_incremental(spark, odd_dir, str(tmp_path))

    connection = connect_duckdb(odd_dir)
    connection.execute(f"CREATE TABLE rebuilt AS {get_spec_sql('case_mart')}")
    replace_input_tables(
        connection,
        case_movements="FROM case_movements WHERE ingestion_timestamp < '2026-01-01'",
    )
    expected_sql = f"""SELECT rebuilt.*, rebuilt IS DISTINCT FROM earlier AS changed
                   FROM rebuilt JOIN ({get_spec_sql("case_mart")}) earlier USING (numero_processo)"""
    assert_tables_equal(
        queries.mart_refresh_incremental(spark, odd_dir, str(tmp_path)),
        run_sql(connection, expected_sql),
    )
