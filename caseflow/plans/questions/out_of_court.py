"""Outcome metrics for out-of-court recoveries filed under the current law."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import OBSERVATION_END
from caseflow.functions.stats import count_where, mean, median, percent
from caseflow.operators.frames import aggregate_by
from caseflow.plans.gold.populations import IS_OUT_OF_COURT


def board(mart: DataFrame, observed_until: date = OBSERVATION_END) -> DataFrame:
    """Summarise cases by status (bankrupt, closed or open), including the median age of open cases.

    A case is open until it has a decree or closure date, regardless of plan approval or extinction.
    """
    is_open = "data_decretao_falencia IS NULL AND data_encerramento IS NULL"
    age_days = F.expr(
        f"CASE WHEN {is_open} THEN datediff(DATE'{observed_until}', data_ajuizamento) END"
    )
    total_count = F.count("*")
    bankrupt_count = F.count("data_decretao_falencia")
    closed_count = count_where(
        "data_decretao_falencia IS NULL AND data_encerramento IS NOT NULL"
    )
    open_count = count_where(is_open)
    return aggregate_by(
        mart.filter(IS_OUT_OF_COURT).withColumn("age", age_days),
        total_re=total_count,
        com_homologacao=F.count("data_homologacao_plano"),
        convoluidas_falencia=bankrupt_count,
        encerradas_sem_convolacao=closed_count,
        em_andamento=open_count,
        pct_convoluidas=percent(bankrupt_count, total_count),
        pct_encerradas=percent(closed_count, total_count),
        pct_em_andamento=percent(open_count, total_count),
        mediana_dias_em_andamento_ate_corte=median("age"),
    )


def by_outcome(mart: DataFrame) -> DataFrame:
    """Summarise duration and creditor objections by outcome."""
    return aggregate_by(
        mart.filter(IS_OUT_OF_COURT),
        "cenario_desfecho",
        n=F.count("*"),
        mediana_duracao_dias=median("dias_duracao_processo_total"),
        media_impugnacoes=mean("qtd_impugnacoes"),
        com_impugnacao=count_where("qtd_impugnacoes > 0"),
    )


def coherence(mart: DataFrame) -> DataFrame:
    """Count cases with a stay end date, which should only be set when an approval or decree is recorded."""
    return aggregate_by(
        mart.filter(IS_OUT_OF_COURT),
        total_re=F.count("*"),
        com_fim_stay=F.count("data_fim_stay"),
    )


def compute_uncontested_plan_rate(mart: DataFrame) -> DataFrame:
    """Compute the plan approval rate and the percentage of approved plans with no objections."""
    approved_count = F.count("data_homologacao_plano")
    uncontested_count = count_where(
        "data_homologacao_plano IS NOT NULL AND qtd_impugnacoes = 0"
    )
    return aggregate_by(
        mart.filter(IS_OUT_OF_COURT),
        total_re=F.count("*"),
        homologadas=approved_count,
        homologadas_sem_impugnacao=uncontested_count,
        taxa_homologacao_pct=percent(approved_count, F.count("*"), places=2),
        pct_sem_impugnacao=percent(uncontested_count, approved_count, places=2),
    )
