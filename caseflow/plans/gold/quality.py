"""Data quality checks for the gold layer: gates that fail a load, and a non-blocking baseline comparison."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.domain import CaseClass
from caseflow.functions.stats import count_where, median, percent
from caseflow.operators.gates import enforce_checks
from caseflow.plans.gold import tables
from caseflow.plans.gold.populations import IS_BANKRUPTCY, IS_OUT_OF_COURT, IS_RECOVERY
from caseflow.storage.appends import find_new_rows
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import materialize

# Predicates that identify invalid rows.
STAY_VIOLATIONS = {
    "stay_negativo": "dias_stay_period < 0",
    "cota_menor_que_stay": "dias_stay_limite_superior < dias_stay_period",
}
LIFECYCLE_VIOLATIONS = {
    "antes_ajuizamento": "data_encerramento_processo < data_ajuizamento",
    **STAY_VIOLATIONS,
}

# Informational counts, computed alongside the violations.
_LIFECYCLE_INFO_METRICS = {
    "re_encerradas": f"classe_codigo = {CaseClass.OUT_OF_COURT_RECOVERY} AND ind_processo_encerrado = 1",
    "encerramentos_descartados": "marco_encerramento < data_ajuizamento",
}

# This metric may also be backfilled into an earlier run's quality table, so it is appended separately.
APPENDED_METRIC = "re_encerradas_tpu22"


def check_lifecycle(fact: DataFrame) -> dict[str, int]:
    """Return the lifecycle fact's quality metrics, raising :class:`QualityGateError` on any violation."""
    metrics = (
        fact.agg(*_conditional_counts(LIFECYCLE_VIOLATIONS | _LIFECYCLE_INFO_METRICS))
        .first()
        .asDict()
    )
    enforce_checks(
        "lifecycle gate", {name: metrics[name] == 0 for name in LIFECYCLE_VIOLATIONS}
    )
    return metrics


def check_incidents(incidents: DataFrame) -> dict[str, int]:
    """Count the incident fact's rows and distinct cases, raising :class:`QualityGateError` if they differ."""
    row_count, case_count = incidents.agg(
        F.count("*"), F.count_distinct("numero_processo")
    ).first()
    enforce_checks("incident gate", {"one row per case": row_count == case_count})
    return {"incidentes": row_count, "incidentes_distintos": case_count}


def check_mart(mart: DataFrame) -> dict[str, int]:
    """Count the mart's rows and distinct cases, raising :class:`QualityGateError` on an invalid grain or duration."""
    metrics = mart.agg(
        F.count("*"),
        F.count_distinct("numero_processo"),
        *_conditional_counts(STAY_VIOLATIONS),
    ).first()
    row_count, case_count = metrics[:2]
    enforce_checks(
        "mart gate",
        {"one row per case": row_count == case_count}
        | {name: metrics[name] == 0 for name in STAY_VIOLATIONS},
    )
    return {"total": row_count, "distintos": case_count}


def baseline_regression(mart: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ten key mart metrics in a single pass, along with their deviations from the baseline."""

    def count_recoveries_with(column: str) -> Column:
        return count_where(f"{IS_RECOVERY} AND {column} IS NOT NULL")

    recovery_count = count_where(IS_RECOVERY)
    converted_count = count_recoveries_with("data_decretao_falencia")
    metrics = {
        "rj_classe_129_escopo_atual": recovery_count,
        "rj_com_marco_processamento": count_recoveries_with(
            "data_processamento_efetivo"
        ),
        "mediana_dias_processamento": median(
            f"CASE WHEN {IS_RECOVERY} THEN dias_distribuicao_processamento END"
        ),
        "rj_convolucoes": converted_count,
        "taxa_convolucao_rj_pct": percent(converted_count, recovery_count, places=2),
        "rj_com_tutela": count_recoveries_with("data_primeira_tutela"),
        "homologacoes_plano_rj": count_recoveries_with("data_homologacao_plano"),
        "falencias_classe_108": count_where(IS_BANKRUPTCY),
        "re_classe_128_escopo_atual": count_where(IS_OUT_OF_COURT),
        APPENDED_METRIC: count_where(
            f"{IS_OUT_OF_COURT} AND data_encerramento IS NOT NULL"
        ),
    }
    actuals = mart.agg(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    # Subtract as decimals so that floating-point error does not affect the rounding of ties such as 0.005.
    decimal_diff_sql = (
        "try_cast(valor AS decimal(30, 10)) - try_cast(esperado AS decimal(30, 10))"
    )
    return (
        actuals.unpivot([], list(metrics), "metrica", "valor")
        .join(
            baselines.select("metrica", "esperado", "fonte_esperado"), "metrica", "left"
        )
        .selectExpr(
            "*",
            f"coalesce(CAST(round({decimal_diff_sql}, 2) AS double), valor - esperado) AS desvio",
        )
    )


def check_baseline(comparison: DataFrame) -> None:
    """Raise :class:`QualityGateError` if a :func:`baseline_regression` result is empty or any metric deviates.

    A regular load only records deviations, since new data is expected to change the metrics. This check
    is for reruns on frozen data, where a deviation means that the logic has changed.
    """
    deviations = dict(comparison.select("metrica", "desvio").collect())
    metric_checks = {metric: not deviation for metric, deviation in deviations.items()}
    enforce_checks(
        "baseline check", {"metrics were measured": bool(deviations), **metric_checks}
    )


def write_baseline_comparison(
    warehouse: Warehouse, comparison: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the quality table with a :func:`baseline_regression` result and return the stored table."""
    metrics = materialize(comparison.withColumn("executado_em", F.lit(run_time)))
    warehouse.overwrite(
        tables.QUALITY, metrics.filter(f"metrica <> '{APPENDED_METRIC}'")
    )
    return append_missing_metrics(
        warehouse, metrics.filter(f"metrica = '{APPENDED_METRIC}'")
    )


def append_missing_metrics(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Append metrics missing from the quality table, leaving existing rows unchanged, and return the stored table."""
    return warehouse.append(
        tables.QUALITY,
        find_new_rows(metrics, warehouse.read(tables.QUALITY), ["metrica"]),
    )


def _conditional_counts(conditions: Mapping[str, str]) -> list[Column]:
    return [
        count_where(condition).alias(name) for name, condition in conditions.items()
    ]
