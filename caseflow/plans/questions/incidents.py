"""Creditor incidents (claims and objections) per recovery and their relationship to case duration.

A recovery's *direct count* is the number of claims and objections of any type, dated or not, that
share its link key. The mart's count columns exclude general claims and undated cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.case_number import LINK_KEY
from caseflow.functions.stats import (
    count_where,
    mean,
    median,
    percent,
    percentile,
    ratio,
)
from caseflow.operators.frames import aggregate_by
from caseflow.plans.gold.incidents import INCIDENT_COUNTS, with_linked_counts
from caseflow.plans.gold.populations import IS_CREDITOR_INCIDENT, IS_RECOVERY


def incidence(mart: DataFrame) -> DataFrame:
    """Summarise incidents per recovery using both the mart's count columns and the direct count.

    N incidents yield at most about sqrt(2N) distinct counts, which bounds the percentile aggregation buffer.
    """
    return aggregate_by(
        _get_recoveries_with_counts(mart),
        total_rj=F.count("*"),
        hab_via_contador=F.sum("qtd_habilitacoes"),
        imp_via_contador=F.sum("qtd_impugnacoes"),
        incidentes_via_filho=F.sum("direct"),
        media_incidentes_por_rj=mean("direct", places=2),
        mediana_incidentes=percentile("direct", 0.5, "bigint"),
        p90_incidentes=percentile("direct", 0.9, "bigint"),
        pct_rj_com_incidente=percent(count_where("direct > 0"), F.count("*")),
        max_incidentes=F.max("direct"),
    )


def contrast(mart: DataFrame, cases: DataFrame | None = None) -> DataFrame:
    """Compare durations of recoveries with and without incidents, counted from ``cases`` (default: ``mart``)."""
    return aggregate_by(
        _get_recoveries_with_counts(mart, cases),
        F.expr("if(direct > 0, 'com incidente', 'sem incidente') AS grupo"),
        qtd_rj=F.count("*"),
        **_duration_aggregates(),
    )


def summarise_by_volume_band(
    mart: DataFrame, cases: DataFrame | None = None
) -> DataFrame:
    """Summarise recovery durations binned by number of incidents, counted from ``cases`` (default: ``mart``)."""
    band_sql = "CASE WHEN direct = 0 THEN '0' WHEN direct <= 5 THEN '1-5' WHEN direct <= 20 THEN '6-20' ELSE '>20' END"
    return aggregate_by(
        _get_recoveries_with_counts(mart, cases),
        F.expr(f"{band_sql} AS faixa"),
        qtd_rj=F.count("*"),
        incidentes=F.sum("direct"),
        **_duration_aggregates(),
    )


def compute_unit_workload(mart: DataFrame, cases: DataFrame | None = None) -> DataFrame:
    """Compute incident counts and recovery durations per court unit.

    Each incident is counted once per unit, even if several of the unit's recoveries share its link key.
    ``mart`` must include the court and unit columns. Recoveries with a null unit form one row per court.
    """
    cases = mart if cases is None else cases
    unit = F.struct("tribunal_origem", "orgao_julgador_codigo").alias("unit")
    unit_link_counts = (
        _get_recoveries_with_counts(cases).select(unit, *LINK_KEY, "direct").distinct()
    )
    recovery_stats = aggregate_by(
        mart.filter(IS_RECOVERY),
        unit,
        qtd_rj=F.count("*"),
        rj_ativas=count_where("cenario_desfecho = 'ativo'"),
        **_duration_aggregates(),
    )
    return recovery_stats.join(
        aggregate_by(unit_link_counts, "unit", incidentes=F.sum("direct")), "unit"
    ).select(
        "unit.*",
        "qtd_rj",
        "rj_ativas",
        "incidentes",
        ratio(F.col("incidentes"), F.col("qtd_rj"), places=2).alias(
            "incidentes_por_rj"
        ),
        *_duration_aggregates(),
    )


def _get_recoveries_with_counts(
    mart: DataFrame, cases: DataFrame | None = None
) -> DataFrame:
    """Return recoveries with the ``direct`` count and any incident count columns missing from ``mart``."""
    count_conditions = {
        name: condition
        for name, condition in INCIDENT_COUNTS.items()
        if name not in mart.columns
    }
    count_conditions["direct"] = IS_CREDITOR_INCIDENT
    return with_linked_counts(
        mart.filter(IS_RECOVERY), mart if cases is None else cases, count_conditions
    )


def _duration_aggregates() -> dict[str, Column]:
    return {
        "com_proc": F.count("dias_distribuicao_processamento"),
        "mediana_proc": median("dias_distribuicao_processamento"),
        "com_desfecho": F.count("dias_duracao_processo_total"),
        "mediana_duracao_total": median("dias_duracao_processo_total"),
    }
