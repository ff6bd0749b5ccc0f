"""Bankruptcy duration and recovery-to-bankruptcy conversion metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import CURRENT_LAW, FORMER_LAW, OBSERVATION_END
from caseflow.functions.stats import count_where, mean, median, percent, percentile
from caseflow.operators.frames import aggregate_by
from caseflow.operators.histograms import cumulative_incidence
from caseflow.plans.gold.populations import IS_BANKRUPTCY, IS_OUT_OF_COURT, IS_RECOVERY

_DURATION_COLUMN = "dias_duracao_falencia"


def coverage(mart: DataFrame) -> DataFrame:
    """Count all bankruptcy cases, those with a decree, and those with a valid duration."""
    return aggregate_by(
        mart.filter(IS_BANKRUPTCY),
        total_falencias=F.count("*"),
        com_decretacao=F.count("data_decretao_falencia"),
        com_duracao_medida=count_where(f"{_DURATION_COLUMN} >= 0"),
    )


def duration_by_regime(mart: DataFrame) -> DataFrame:
    """Summarise days from decree to closure by legal regime (current or former law)."""
    return aggregate_by(
        mart.filter(f"{IS_BANKRUPTCY} AND {_DURATION_COLUMN} >= 0"),
        F.expr(
            f"if(escopo_lei_atual, '{CURRENT_LAW}', '{FORMER_LAW} (antiga)') AS regime_legal"
        ),
        qtd_falencias=F.count("*"),
        media_dias=mean(_DURATION_COLUMN),
        mediana_dias=median(_DURATION_COLUMN),
        p25_dias=percentile(_DURATION_COLUMN, 0.25),
        p90_dias=percentile(_DURATION_COLUMN, 0.9),
    )


def conversion_rates(mart: DataFrame) -> DataFrame:
    """Compute bankruptcy conversion rates for all recoveries and for granted ones, plus time to conversion."""
    grant_col = "data_processamento_efetivo"
    decree_col = "data_decretao_falencia"
    granted_count = F.count(grant_col)
    converted_count = F.count(decree_col)
    converted_with_grant_count = count_where(
        f"{decree_col} IS NOT NULL AND {grant_col} IS NOT NULL"
    )
    return aggregate_by(
        mart.filter(IS_RECOVERY),
        total_rj=F.count("*"),
        com_concessao=granted_count,
        convoladas=converted_count,
        taxa_bruta_pct=percent(converted_count, F.count("*"), places=2),
        taxa_condicionada_pct=percent(
            converted_with_grant_count, granted_count, places=2
        ),
        mediana_dias_ate_convolacao=median("dias_ate_convolucao"),
        media_dias_ate_convolacao=mean("dias_ate_convolucao"),
        pct_convolacao_antes_da_concessao=percent(
            converted_count - converted_with_grant_count, converted_count
        ),
    )


def compute_conversion_curve(
    timeline: DataFrame, observed_until: date = OBSERVATION_END
) -> DataFrame:
    """Compute the cumulative incidence of bankruptcy by days since filing for judicial and out-of-court recoveries.

    A crude rate understates the risk because recent cases have had less time to convert. Open cases
    are right-censored at ``observed_until``, and closure and extinction are treated as competing
    events. Cases with a decree dated before their filing are excluded.
    """
    decree_col = "data_decretao_falencia"
    cutoff = f"DATE'{observed_until}'"
    extinction_sql = (
        "CASE WHEN data_extincao >= data_ajuizamento THEN data_extincao END"
    )
    durations = (
        timeline.filter(f"({IS_RECOVERY}) OR ({IS_OUT_OF_COURT})")
        .filter(
            f"data_ajuizamento <= {cutoff} AND ({decree_col} < data_ajuizamento) IS NOT TRUE"
        )
        .withColumn(
            "first_end",
            F.expr(f"least({decree_col}, {extinction_sql}, data_encerramento)"),
        )
        .selectExpr(
            "CAST(classe_codigo AS bigint) AS classe_codigo",
            f"datediff(least(first_end, {cutoff}), data_ajuizamento) AS dias",
            f"first_end <= {cutoff} AS ended",
            f"first_end <= {cutoff} AND first_end = {decree_col} AS converted",
        )
    )
    curve = cumulative_incidence(
        durations, ["classe_codigo"], "dias", "ended", "converted"
    )
    return curve.withColumnsRenamed(
        {"at_risk": "em_risco", "events": "convoladas", "incidence": "taxa_acumulada"}
    )
