"""Tests for the silver layer: capture ranking, movement classification, full builds and incremental merges."""

from contextlib import suppress
from itertools import pairwise
from unittest.mock import patch

import duckdb
from pyspark.sql import functions as F

from caseflow.operators.joins import split_by_keys
from caseflow.plans.silver import queries, tables
from caseflow.plans.silver.build import build_silver
from caseflow.plans.silver.cases import build_current_cases, build_latest_capture_report
from caseflow.plans.silver.classification import apply_rule_table, classify, find_events
from caseflow.plans.silver.event_rules import get_revised_rules
from caseflow.plans.silver.incremental import CaseStore
from caseflow.plans.silver.movements import clean_movements, explode_movements
from caseflow.sources.inputs import read_input
from caseflow.sql_specs import get_spec_sql, prepend_spec_ctes
from caseflow.storage.batches import KeyedTable
from caseflow.storage.catalog import list_catalog_columns
from tests.builders import capture, make_document, create_dataframe, make_movement
from tests.comparison import (
    assert_tables_equal,
    collect_by_key,
    connect_duckdb,
    replace_input_tables,
    run_sql,
    tuples,
)


def make_ranked_captures(case_number: str) -> list[dict]:
    """Return captures of one case in ascending rank, each outranking the previous one on a different column."""

    def make_version(loaded_at, court="TJAA", **fields) -> dict:
        return capture(make_document(case_number, **fields), loaded_at, court)

    return [
        make_version(None, grau="G2"),
        make_version("2026-01-01", grau=None, id="z"),
        make_version("2026-01-01", id="a"),
        make_version("2026-01-01", id="b", classe={"codigo": 1}),
        make_version("2026-01-01", id="b", classe={"codigo": 2}, court=None),
        make_version("2026-01-01", id="b", classe={"codigo": 2}),
        make_version("2026-01-02", grau=None, id=None, classe={"codigo": 3}),
    ]


def test_merge_updates_case_only_for_strictly_higher_ranked_capture(spark, tmp_path):
    first_batch = []
    second_batch = []
    expected_captures = []
    expected_version_counts = {}
    for pair_index in range(len(make_ranked_captures("")) - 1):
        for arrival_order, indices in {
            "rising": (0, 1),
            "falling": (1, 0),
            "repeated": (1, 1),
        }.items():
            case_number = f"{arrival_order} {pair_index}"
            capture_pair = list(pairwise(make_ranked_captures(case_number)))[pair_index]
            first_batch.append(capture_pair[indices[0]])
            second_batch.append(capture_pair[indices[1]])
            expected_captures.append(capture_pair[1])
            expected_version_counts[case_number] = 2 if arrival_order == "rising" else 1

    store = CaseStore(spark, str(tmp_path))
    store.merge(create_dataframe(spark, "case_captures", first_batch), "first")
    store.merge(create_dataframe(spark, "case_captures", second_batch), "second")
    expected_df = build_current_cases(
        create_dataframe(spark, "case_captures", expected_captures)
    )
    assert tuples(store.cases(), *tables.FLAT_CASE_COLUMNS) == tuples(
        expected_df, *tables.FLAT_CASE_COLUMNS
    )
    assert (
        dict(tuples(store.cases(), "numero_processo", "qtd_versoes"))
        == expected_version_counts
    )


def test_merge_skips_payload_fetch_for_exact_duplicates(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path))
    duplicate_capture = capture(make_document("copied"))
    store.merge(
        create_dataframe(
            spark, "case_captures", [duplicate_capture, capture(make_document("tied"))]
        ),
        "first",
    )
    with patch.object(
        KeyedTable, "fetch", autospec=True, side_effect=KeyedTable.fetch
    ) as fetch_spy:
        store.merge(
            create_dataframe(
                spark,
                "case_captures",
                [duplicate_capture, capture(make_document("tied", formato={}))],
            ),
            "second",
        )
    header_keys, payload_keys = (
        tuples(call.args[1], "numero_processo") for call in fetch_spy.mock_calls
    )
    assert (header_keys, payload_keys) == ([("copied",), ("tied",)], [("tied",)])


def test_report_compares_payloads_only_when_tiebreak_affects_output(spark):
    tied_captures = [
        capture(make_document("contested", movimentos=[{}] * count)) for count in (1, 2)
    ]
    rows = [*tied_captures, capture(make_document("contested"), loaded=None)]
    rows += make_ranked_captures("ranked") + [capture(make_document("copied"))] * 3
    fetched_payloads = []

    def split_by_keys_spy(*args):
        fetched_payloads.extend(tuples(split_by_keys(*args)[1], "raw_payload"))
        return split_by_keys(*args)

    with patch("caseflow.plans.silver.cases.split_by_keys", split_by_keys_spy):
        report_df = build_latest_capture_report(
            create_dataframe(spark, "case_captures", rows)
        )
    assert fetched_payloads == sorted(
        (tied_capture["raw_payload"],) for tied_capture in tied_captures
    )
    assert tuples(
        report_df, "numero_processo", "qtd_movimentos", "qtd_descartadas", "qtd_empates"
    ) == [
        ("contested", 1, 2, 1),
        ("copied", 0, 2, 2),
        ("ranked", 0, 6, 0),
    ]


def test_build_reads_each_capture_once(spark, odd_dir, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda payload: read_count.add(1) or payload
    ).asNondeterministic()
    captures_df = read_input(spark, odd_dir, "case_captures")
    instrumented_df = captures_df.withColumn(
        "raw_payload", count_reads_udf("raw_payload")
    )
    build_silver(
        warehouse, instrumented_df, create_dataframe(spark, "qa_baselines", [])
    )
    assert read_count.value == captures_df.count()


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, stopping_at
):
    batch_df = create_dataframe(
        spark,
        "case_captures",
        [capture(make_document("a")), capture(None), capture(None)],
    )
    with stopping_at(KeyedTable, "upsert"):
        CaseStore(spark, str(tmp_path)).merge(batch_df, "only")
    for _ in range(2):
        store = CaseStore(spark, str(tmp_path))
        store.merge(batch_df, "only")
        assert tuples(store.cases(), "numero_processo", "qtd_versoes") == [("a", 1)]
        assert tuples(store.quarantine(), "reason") == [("null_payload",)] * 2


def test_malformed_complement_does_not_drop_valid_entries(spark):
    movements = [
        {
            "codigo": 1,
            "complementosTabelados": [7, {"nome": "homologado", "descricao": "plano"}],
        },
        {"codigo": 2},
    ]
    cases_df = build_current_cases(
        create_dataframe(
            spark, "case_captures", [capture(make_document("a", movimentos=movements))]
        )
    )
    cleaned_df = clean_movements(explode_movements(cases_df))
    assert tuples(cleaned_df, "movimento_codigo", "complementos_txt") == [
        (1, ":  | homologado: plano"),
        (2, ""),
    ]


def test_classify_applies_first_matching_rule(spark):
    rows = [
        make_movement("several", 0, 202, "HOMOLOGADO\no plano, tutela concedida"),
        make_movement(
            "other class",
            0,
            1,
            "Homologado o plano e o processamento",
            classe_codigo_mov=108,
        ),
        make_movement(
            "across complements",
            0,
            None,
            None,
            complementos=[{"nome": "homologa"}, {"descricao": "PLANO"}],
        ),
        make_movement("accent", 0, 1, "Tutéla"),
        make_movement("denial", 0, 1, "Gratuidade NÃO concedida"),
    ]
    cleaned_df = clean_movements(create_dataframe(spark, "case_movements", rows))
    assert tuples(
        classify(cleaned_df),
        "numero_processo",
        "regra_aplicada",
        "ultima_regra",
        "qtd_regras",
    ) == [
        ("accent", None, None, 0),
        ("across complements", "R12", "R12", 1),
        ("denial", "R16", "R17", 2),
        ("other class", None, None, 0),
        ("several", "R12", "R16", 4),
    ]
    revised_by_case = collect_by_key(classify(cleaned_df, get_revised_rules()))
    assert (
        revised_by_case["accent"].regra_aplicada,
        revised_by_case["denial"].regra_aplicada,
    ) == ("R15", "R17")


def test_find_events_prefilter_drops_no_events(spark, odd_dir):
    movements_df = read_input(spark, odd_dir, "case_movements")
    assert tuples(find_events(movements_df)) == tuples(
        classify(clean_movements(movements_df)).filter("qtd_regras > 0")
    )


def test_rule_table_applies_rules_by_priority_and_logs_invalid_rules(spark, caplog):
    rules = [
        (30, "A", "repeated", None, "QTD_OCORRENCIAS > 1"),
        (20, "B", "broken", None, "movimento_codigo IN ("),
        (10, "A", "coded", None, "movimento_codigo = 5 -- a comment"),
    ]
    movements = (
        [make_movement("a", 0, 5)] * 2
        + [make_movement("b", 0, None)] * 2
        + [make_movement("c", 0, None)]
    )
    cleaned_df = clean_movements(create_dataframe(spark, "case_movements", movements))
    labeled_df = apply_rule_table(
        cleaned_df, create_dataframe(spark, "marking_rules", rules)
    )
    assert tuples(
        labeled_df, "numero_processo", "ordem", "categoria_evento", "qtd_regras"
    ) == [
        ("a", 10, "coded", 2),
        ("b", 30, "repeated", 1),
    ]
    assert "priority 20, B: [PARSE_SYNTAX_ERROR]" in caplog.text
    assert apply_rule_table(
        cleaned_df, create_dataframe(spark, "marking_rules", [])
    ).isEmpty()


def test_rule_table_handles_many_rules_and_evaluation_errors(spark):
    conditions = [f"movimento_codigo = {code}" for code in range(1001)]
    conditions += ["movimento_nome = 5", "1 / movimento_codigo > 1"]
    rules_df = create_dataframe(
        spark,
        "marking_rules",
        [
            (priority, "R", "c", None, condition)
            for priority, condition in enumerate(conditions)
        ],
    )
    movements_df = create_dataframe(
        spark,
        "case_movements",
        [
            make_movement("a", 0, 0),
            make_movement("b", 0, 1000),
            make_movement("c", 0, None, "5"),
        ],
    )
    labeled_df = apply_rule_table(clean_movements(movements_df), rules_df)
    assert tuples(labeled_df, "numero_processo", "ordem", "qtd_regras") == [
        ("a", 0, 1),
        ("b", 1000, 1),
        ("c", 1001, 1),
    ]


def test_sample_rule_table_output_matches_duckdb(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.execute(f"CREATE TABLE fact AS {get_spec_sql('movement_fact')}")
    rule_queries = []
    for priority, condition in connection.sql(
        "SELECT ordem, coalesce(condicao_sql, '') FROM marking_rules"
    ).fetchall():
        rule_query = (
            f"SELECT *, {priority}::BIGINT AS ordem FROM fact WHERE {condition}"
        )
        with suppress(duckdb.ParserException, duckdb.BinderException):
            connection.sql(rule_query)
            rule_queries.append(rule_query)
    expected_sql = f"""
        SELECT m.* EXCLUDE (qtd_regras), regra_id, categoria_evento, qtd_regras
        FROM (SELECT * EXCLUDE (ordem), min(ordem) AS ordem, count(*)::INTEGER AS qtd_regras
              FROM ({" UNION ALL ".join(rule_queries)}) GROUP BY ALL) m
        JOIN marking_rules USING (ordem)"""
    assert_tables_equal(
        queries.apply_rule_table(spark, sample_dir), run_sql(connection, expected_sql)
    )


def test_build_writes_all_tables_with_comments_and_reports_row_counts(
    spark, odd_dir, warehouse
):
    baselines_df = read_input(spark, odd_dir, "qa_baselines")
    build_silver(
        warehouse,
        create_dataframe(
            spark, "case_captures", [capture(make_document("stale")), capture(None)]
        ),
        baselines_df,
    )
    metrics = collect_by_key(
        queries.silver_build(spark, odd_dir, warehouse.root), "metrica"
    )

    connection = connect_duckdb(odd_dir)
    replace_input_tables(
        connection,
        court_cases="FROM captured_cases",
        case_movements="FROM captured_movements",
    )
    table_specs_by_query = {
        "payload_quarantine": tables.QUARANTINE,
        "unit_name_variants": tables.UNIT_VARIANTS,
        "subject_catalog": tables.SUBJECTS,
        "case_subject_bridge": tables.CASE_SUBJECTS,
        "movement_fact": tables.MOVEMENTS,
        "classify_movements": tables.CLASSIFIED_MOVEMENTS,
        "dated_milestones": tables.MILESTONES,
    }
    for query_name, spec in table_specs_by_query.items():
        assert_tables_equal(
            warehouse.read(spec), run_sql(connection, get_spec_sql(query_name))
        )

    metric_sources = {
        "processos_distintos": "court_cases",
        "movimentos_totais": "movement_fact",
        "movimentos_com_data_valida": "movement_fact WHERE precisao_suficiente",
        "eventos_classificados_por_regra": "classify_movements WHERE qtd_regras > 0",
        "marcos_processuais_datados": "dated_milestones",
        "variantes_de_orgao": "unit_name_variants",
        "assuntos": "subject_catalog",
        "pontes": "case_subject_bridge",
        "quarentena": "payload_quarantine",
    }
    expected_counts = {
        metric: run_sql(connection, prepend_spec_ctes(f"FROM {source}")).num_rows
        for metric, source in metric_sources.items()
    }
    assert {metric: row.valor for metric, row in metrics.items()} == expected_counts
    assert (metrics["processos_distintos"].esperado, metrics["pontes"].esperado) == (
        3.0,
        None,
    )
    assert (
        warehouse.read(tables.CASE_DIMENSION).count()
        == expected_counts["processos_distintos"]
    )
    assert warehouse.read(tables.RULES).count() == 9
    assert all(
        column.comment
        for column in list_catalog_columns(
            warehouse, [spec.name for spec in tables.ALL]
        ).collect()
    )
