"""Derive each case's grant, outcome and durations from its milestones.

All derivations are row-level expressions over ``data_ajuizamento`` and the milestone dates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caseflow.domain import LEGAL_STAY_DAYS, GrantSource
from caseflow.plans.gold.milestones import (
    get_distinct_milestone_candidates,
    with_milestones,
)

# Both mappings are resolved by priority, not by date: the first non-null column is used.
GRANT_PRECEDENCE = {
    GrantSource.WORDING: "marco_proc_r9",
    GrantSource.CODE: "marco_proc_estrito",
    GrantSource.ROUTINE_ORDER: "marco_proc_proxy",
}
OUTCOME_PRECEDENCE = {
    "homologacao_plano": "data_homologacao_prj",
    "decretao_falencia": "data_decretacao_falencia",
    "extincao": "data_extincao",
    "encerramento": "data_encerramento_processo",
}

GRANT_COLUMNS = (
    "data_deferimento_rj",
    "fonte_deferimento",
    "ind_deferido",
    "dias_ate_deferimento_rj",
)
OUTCOME_COLUMNS = (
    *OUTCOME_PRECEDENCE.values(),
    "evento_fim",
    "cenario_desfecho",
    "data_fim_stay",
)


def build_case_timeline(cases: DataFrame, events: DataFrame) -> DataFrame:
    """Add the milestone dates and the derived lifecycle columns to ``cases``.

    Every column of ``cases`` is carried through the join, so prune unused columns first.
    """
    return derive_lifecycle_columns(
        with_milestones(cases, get_distinct_milestone_candidates(events))
    )


def derive_lifecycle_columns(milestones: DataFrame) -> DataFrame:
    """Add the grant, outcome, indicator and duration columns derived from the milestone dates."""
    event_dates = milestones.selectExpr(
        "*",
        f"{_coalesce_dates_sql(GRANT_PRECEDENCE)} AS data_deferimento_rj",
        f"{_source_label_sql(GRANT_PRECEDENCE)} AS fonte_deferimento",
        "marco_homologacao AS data_homologacao_prj",
        "marco_falencia AS data_decretacao_falencia",
        "marco_extincao AS data_extincao",
        "marco_tutela AS data_primeira_tutela",
        # A closing dated before the filing belongs to an earlier proceeding in the same case file.
        "if(marco_encerramento >= data_ajuizamento, marco_encerramento, marco_baixa_definitiva)"
        " AS data_encerramento_processo",
        # Only a plan approval or a bankruptcy ends the stay period.
        "least(marco_homologacao, marco_falencia) AS data_fim_stay",
    )
    outcomes = event_dates.selectExpr(
        "*",
        f"{_coalesce_dates_sql(OUTCOME_PRECEDENCE)} AS evento_fim",
        f"coalesce({_source_label_sql(OUTCOME_PRECEDENCE)}, 'ativo') AS cenario_desfecho",
        f"{_days_since_grant_sql('data_fim_stay')} AS dias_stay_period",
    )
    return outcomes.selectExpr(
        "*",
        "if(data_deferimento_rj IS NULL, 0, 1) AS ind_deferido",
        "if(data_decretacao_falencia IS NULL, 0, 1) AS ind_falencia",
        "if(evento_fim IS NULL, 0, 1) AS ind_processo_encerrado",
        f"if(dias_stay_period > {LEGAL_STAY_DAYS}, 1, 0) AS ind_stay_period_excedido_180d",
        "datediff(data_deferimento_rj, data_ajuizamento) AS dias_ate_deferimento_rj",
        # The stay period cannot outlast the case, so the case's end date is an upper bound.
        f"{_days_since_grant_sql('evento_fim')} AS dias_stay_limite_superior",
        "datediff(data_decretacao_falencia, data_ajuizamento) AS dias_ate_falencia",
        "datediff(coalesce(data_encerramento_processo, data_extincao), data_decretacao_falencia)"
        " AS dias_duracao_falencia",
        "datediff(evento_fim, data_ajuizamento) AS dias_tramitacao_total",
    )


def lifecycle_fact(case_dimension: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the central fact table, with one timeline row per case in the case dimension.

    ``candidates`` is the output of :func:`get_distinct_milestone_candidates`.
    """
    return derive_lifecycle_columns(
        with_milestones(case_dimension, candidates)
    ).selectExpr(
        "*",
        "sk_tempo_ajuizamento AS sk_tempo",
        "data_ajuizamento AS data_inicio_processo",
        "CAST(NULL AS date) AS data_sentenca_acordao",
    )


def _coalesce_dates_sql(precedence: Mapping[str, str]) -> str:
    return f"coalesce({', '.join(precedence.values())})"


def _source_label_sql(precedence: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{label}'"
        for label, column in precedence.items()
    )
    return f"CASE {branches} END"


def _days_since_grant_sql(end_column: str) -> str:
    return f"CASE WHEN {end_column} >= data_deferimento_rj THEN datediff({end_column}, data_deferimento_rj) END"
