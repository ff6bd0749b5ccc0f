"""Test model quality on holdout cases and guard against data leakage."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from caseflow.models import queries
from caseflow.models.movement_codes import predict_missing_codes
from caseflow.models.outcomes import predict_case_duration, predict_conversion_risk
from caseflow.models.plan_approvals import infer_approvals, evaluate_masked_approvals
from caseflow.models.traits import (
    held_out_auc,
    held_out_mae,
    with_probability,
    with_predicted_days,
)
from caseflow.plans.silver.classification import find_milestone_events
from caseflow.plans.silver.movements import clean_movements
from caseflow.sql_specs import prepend_spec_ctes
from tests.builders import (
    DEFAULT_FILING_DATE,
    date_after_filing,
    make_case,
    create_dataframe,
    make_movement,
)
from tests.comparison import (
    assert_tables_equal,
    collect_by_key,
    connect_duckdb,
    run_sql,
    tuples,
)

HOLDOUT_FILING_DATE = date(2020, 1, 5)


def make_recovery_cases(spark, train_count: int, holdout_count: int):
    """Create recovery cases numbered from "0", with the holdout cases last."""
    filing_dates = [DEFAULT_FILING_DATE] * train_count + [
        HOLDOUT_FILING_DATE
    ] * holdout_count
    return create_dataframe(
        spark,
        "court_cases",
        [
            make_case(str(serial), filed=filing_date)
            for serial, filing_date in enumerate(filing_dates)
        ],
    )


def test_metrics_use_holdout_rows_only(spark):
    rows = [
        (True, True, 0.9, 1),
        (True, False, 0.9, 0),
        (True, False, 0.2, None),
        (False, True, 0.0, 1),
    ]
    scored_df = create_dataframe(
        spark, "held_out boolean, label boolean, score double, actual int", rows
    )
    assert held_out_auc(scored_df, "label", "score") == 0.75
    assert held_out_auc(scored_df.where("label"), "label", "score") is None
    assert held_out_mae(scored_df, "actual", "score") == pytest.approx(0.5)


def test_rarest_feature_in_large_vocabulary_affects_prediction(spark):
    rows = [([f"common {serial % 1100}"], False, 100) for serial in range(4400)] + [
        (["rare"], False, 10_000)
    ] * 3
    examples_df = create_dataframe(
        spark,
        "traits array<string>, held_out boolean, days int",
        [*rows, (["unseen"], True, None)],
    )
    predictions = dict(
        with_predicted_days(examples_df, "days", "typical")
        .selectExpr("traits[0]", "typical")
        .collect()
    )
    assert (
        predictions["rare"]
        > 1.2 * predictions["unseen"]
        == pytest.approx(120, rel=0.02)
    )


def test_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    examples_df = create_dataframe(
        spark,
        "traits array<string>, held_out boolean, failed boolean",
        [(["a"], False, True)] * 3,
    )
    examples_df = examples_df.union(
        examples_df.selectExpr("array('b')", "held_out", "false")
    )
    probabilities = dict(
        with_probability(examples_df, "failed", "chance")
        .selectExpr("traits[0]", "chance")
        .collect()
    )
    assert probabilities["a"] > 0.5 > probabilities["b"]


def test_conversion_risk_meets_holdout_auc_threshold(spark, large_sample_dir):
    predictions = queries.conversion_risk_model(spark, large_sample_dir).toArrow()
    labels_sql = """SELECT numero_processo, data_decretao_falencia IS NOT NULL AS convolada,
                       day(data_ajuizamento) % 5 = 0 AS held_out FROM recoveries"""
    assert_tables_equal(
        predictions.drop_columns("risco"),
        run_sql(connect_duckdb(large_sample_dir), prepend_spec_ctes(labels_sql)),
    )

    scored_pdf = predictions.to_pandas()
    positive_scores = scored_pdf.risco[
        scored_pdf.held_out & scored_pdf.convolada
    ].to_numpy()
    negative_scores = scored_pdf.risco[
        scored_pdf.held_out & ~scored_pdf.convolada
    ].to_numpy()
    assert scored_pdf.risco.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


def test_conversion_risk_ignores_holdout_labels_and_out_of_window_movements(spark):
    movements = [
        make_movement(str(serial), 30, code=5 + serial % 2) for serial in range(24)
    ]
    movements += [
        make_movement(str(serial), 100, code=202) for serial in range(0, 20, 2)
    ]
    leakage_rows = [
        make_movement("21", 100, code=202),
        make_movement("3", 181, code=5),
        make_movement("3", -1, code=5),
    ]

    def predict_risks(rows) -> dict[str, float]:
        scored_df = predict_conversion_risk(
            make_recovery_cases(spark, 20, 4),
            clean_movements(create_dataframe(spark, "case_movements", rows)),
        )
        return dict(tuples(scored_df, "numero_processo", "risco"))

    baseline_risks = predict_risks(movements)
    assert baseline_risks["20"] > baseline_risks["21"]
    assert predict_risks(movements * 2 + leakage_rows) == baseline_risks


def test_duration_model_outperforms_training_median(spark, large_sample_dir):
    predictions = queries.case_duration_model(spark, large_sample_dir).toArrow()
    labels_sql = """SELECT numero_processo, nullif(greatest(dias_duracao_processo_total, -1), -1) AS dias_reais,
                       day(data_ajuizamento) % 5 = 0 AS held_out FROM case_mart WHERE data_ajuizamento IS NOT NULL"""
    assert_tables_equal(
        predictions.drop_columns("dias_previstos"),
        run_sql(connect_duckdb(large_sample_dir), prepend_spec_ctes(labels_sql)),
    )

    scored_pdf = predictions.to_pandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out].dropna(subset="dias_reais")
    baseline_mae = (
        (holdout_pdf.dias_reais - scored_pdf.dias_reais[~scored_pdf.held_out].median())
        .abs()
        .mean()
    )
    assert (scored_pdf.dias_previstos >= 0).all()
    assert (
        holdout_pdf.dias_reais - holdout_pdf.dias_previstos
    ).abs().mean() <= 0.95 * baseline_mae


def test_holdout_durations_do_not_affect_predictions(spark):
    def predict_durations(holdout_days: int) -> list[tuple]:
        closing_movements = [
            make_movement(str(serial), days, code=456)
            for serial, days in enumerate([50, 100, 200, holdout_days])
        ]
        scored_df = predict_case_duration(
            make_recovery_cases(spark, 3, 2),
            find_milestone_events(
                create_dataframe(spark, "case_movements", closing_movements)
            ),
        )
        return tuples(scored_df, "dias_previstos")

    assert (
        predict_durations(10)
        == predict_durations(5000)
        == [(pytest.approx(100, abs=1),)] * 5
    )


def test_predicted_codes_match_coded_movements_with_same_normalised_name(
    spark, large_sample_dir
):
    def normalise_name(name: str) -> str:
        return re.sub(r" nº \d+\Z", "", name.lower()).strip(" ")

    counts_sql = "SELECT movimento_nome, movimento_codigo, count(*) FROM case_movements GROUP BY ALL"
    counts = [
        row
        for row in connect_duckdb(large_sample_dir).sql(counts_sql).fetchall()
        if row[0] is not None
    ]
    known_pairs = {
        (normalise_name(name), code) for name, code, _ in counts if code is not None
    }
    known_names = {name for name, _ in known_pairs}

    predictions = queries.missing_code_model(spark, large_sample_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (name, n) for name, code, n in counts if code is None
    )
    assert {row.codigo_previsto for row in predictions} <= {
        code for _, code in known_pairs
    }
    assert all(
        (normalise_name(name), code) in known_pairs
        for name, _, code in predictions
        if normalise_name(name) in known_names
    )


def test_unseen_movement_names_fall_back_to_looser_matches(spark):
    coded_movements = [make_movement("a", 0, 1, "Juntada de petição")] * 3 + [
        make_movement("a", 0, 2, "Conclusão para decisão")
    ]
    expected = {
        "CONCLUSAO  PARA DECISAO nº 7": 2,
        "Concl. para dec.": 2,
        "Nova decisão": 2,
        "???": 1,
        "": 1,
    }
    movements_df = create_dataframe(
        spark,
        "case_movements",
        coded_movements
        + [make_movement("a", 0, None, name) for name in [*expected, None]],
    )
    assert (
        dict(
            tuples(
                predict_missing_codes(movements_df), "movimento_nome", "codigo_previsto"
            )
        )
        == expected
    )


def test_infers_unrecorded_approvals_and_their_dates(spark):
    # Even-numbered cases have a plan approved 30 days after a meeting, then a payment. Every third approval is unrecorded.
    movements, expected_dates = [], {}
    for serial in range(900):
        case_number, meeting_day = str(serial), 100 + serial % 200
        movements.append(make_movement(case_number, serial % 50))
        if serial % 2 == 0:
            movements += [
                make_movement(case_number, meeting_day, 7, "Assembleia"),
                make_movement(case_number, 400 + serial, 8, "Pagamento"),
            ]
            if serial % 3:
                movements.append(
                    make_movement(
                        case_number, meeting_day + 30, 9, "Homologado o plano"
                    )
                )
            else:
                expected_dates[case_number] = date_after_filing(meeting_day + 30)
    movements.append(make_movement("1", 250, 9, None))
    expected_dates["1"] = date_after_filing(250)

    cleaned_df = clean_movements(create_dataframe(spark, "case_movements", movements))
    rows_by_case = collect_by_key(
        infer_approvals(make_recovery_cases(spark, 700, 200), cleaned_df)
    )
    assert {
        case_number: row.data_estimada
        for case_number, row in rows_by_case.items()
        if row.homologacao_inferida
    } == expected_dates
    assert [rows_by_case[case_number].evidencia for case_number in "012"] == [
        "padrao",
        "vestigio",
        "registro",
    ]
    assert {
        case_number for case_number, row in rows_by_case.items() if row.data_estimada
    } == set(expected_dates)


def test_infers_masked_approvals_from_movement_order_with_date_error_below_baseline(
    spark,
):
    # Every case has a meeting and a notice one day apart. The meeting comes first only in approved cases.
    movements = []
    for serial in range(900):
        case_number = str(serial)
        meeting_day = 250 + serial % 200
        is_approved = serial % 2 == 0
        movements += [
            make_movement(case_number, meeting_day, 7),
            make_movement(case_number, meeting_day + (1 if is_approved else -1), 8),
        ]
        movements += [
            make_movement(case_number, meeting_day + 30, 9, "Homologado o plano")
        ] * (is_approved and serial % 3 > 0)
    metrics = evaluate_masked_approvals(
        make_recovery_cases(spark, 700, 200),
        clean_movements(create_dataframe(spark, "case_movements", movements)),
    ).first()
    assert metrics.encontradas == metrics.ocultadas > 40
    assert (metrics.outras, metrics.outras_inferidas) == (600, 150)
    assert metrics.erro_medio_dias <= 1 and metrics.erro_do_palpite_dias > 40


@pytest.mark.parametrize(
    "model, prediction",
    [
        (queries.conversion_risk_model, "risco"),
        (queries.case_duration_model, "dias_previstos"),
        (queries.missing_code_model, "codigo_previsto"),
        (queries.hidden_plan_approval_model, "probabilidade"),
    ],
)
def test_models_handle_edge_cases_and_empty_tables(
    spark, odd_dir, empty_dir, model, prediction
):
    predictions = tuples(model(spark, odd_dir), prediction)
    assert predictions and all(value >= 0 for (value,) in predictions)
    assert model(spark, empty_dir).isEmpty()
