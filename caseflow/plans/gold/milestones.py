"""Aggregate the movement log to the earliest date of each milestone per case."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import ROUTINE_ORDER_WINDOW, MovementCode


def routine_order_window_sql(min_days: int, max_days: int) -> str:
    """Return a SQL predicate for routine orders dated ``min_days`` to ``max_days`` after filing, inclusive."""
    return (
        f"movimento_codigo = {MovementCode.ROUTINE_ORDER}"
        f" AND datediff(data_movimento, data_ajuizamento) BETWEEN {min_days} AND {max_days}"
    )


# Each milestone is the earliest movement that meets its condition.
CATEGORY_MILESTONES = {
    "marco_proc_r9": "categoria_evento = 'processamento_rj'",
    "marco_proc_estrito": "categoria_evento = 'deferimento_estrito'",
    "marco_homologacao": "categoria_evento = 'homologacao_plano'",
    "marco_falencia": "categoria_evento = 'decretao_falencia'",
    "marco_extincao": "categoria_evento = 'extincao'",
    "marco_encerramento": "categoria_evento = 'encerramento'",
    "marco_tutela": "categoria_evento = 'tutela_urgencia'",
}
POST_FILING_MILESTONES = {
    "marco_proc_proxy": routine_order_window_sql(*ROUTINE_ORDER_WINDOW),
    "marco_baixa_definitiva": (
        f"movimento_codigo = {MovementCode.FINAL_DISCHARGE} AND data_movimento >= data_ajuizamento"
    ),
}
MILESTONES = CATEGORY_MILESTONES | POST_FILING_MILESTONES


def get_first_milestone_dates(events: DataFrame) -> DataFrame:
    """Return one row per case in ``events``, with the earliest date of each milestone category."""
    return events.groupBy("numero_processo").agg(
        *(
            F.expr(f"{_earliest_date_sql(condition)} AS {name}")
            for name, condition in CATEGORY_MILESTONES.items()
        )
    )


def select_milestone_candidates(events: DataFrame) -> DataFrame:
    """Filter to movements that can set a milestone date, selecting only the columns the conditions need."""
    has_milestone_code = f"movimento_codigo IN ({MovementCode.ROUTINE_ORDER}, {MovementCode.FINAL_DISCHARGE})"
    return events.filter(
        f"categoria_evento IS NOT NULL OR {has_milestone_code}"
    ).selectExpr(
        "numero_processo",
        "categoria_evento",
        f"CASE WHEN {has_milestone_code} THEN movimento_codigo END AS movimento_codigo",
        "data_movimento",
    )


def get_distinct_milestone_candidates(events: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`select_milestone_candidates` before it is joined to the cases.

    This leaves at most a few rows per case and date, regardless of how many movements a case has.
    """
    return select_milestone_candidates(events).distinct()


def with_milestones(
    cases: DataFrame, candidates: DataFrame, milestones: Mapping[str, str] = MILESTONES
) -> DataFrame:
    """Add one column per milestone with each case's earliest candidate date that meets its condition.

    See :func:`get_distinct_milestone_candidates` for ``candidates``. A milestone date already in ``cases``
    can only move earlier, so movements can be processed incrementally and in any batch order.
    """
    aggregations = [
        (
            F.expr(f"least({_earliest_date_sql(condition)}, min({name})) AS {name}")
            if name in cases.columns
            else F.expr(f"{_earliest_date_sql(condition)} AS {name}")
        )
        for name, condition in milestones.items()
    ]
    group_columns = [column for column in cases.columns if column not in milestones]
    return (
        cases.join(candidates, "numero_processo", "left")
        .groupBy(*group_columns)
        .agg(*aggregations)
    )


def first_order_in_window(cases: DataFrame, cleaned_movements: DataFrame) -> DataFrame:
    """Return the date of the first routine order usable as a grant proxy, for each case that has one."""
    return _find_first_date_by_code(
        cases, cleaned_movements, MovementCode.ROUTINE_ORDER, "marco_proc_proxy"
    )


def find_first_discharge_after_filing(
    cases: DataFrame, cleaned_movements: DataFrame
) -> DataFrame:
    """Return the date of the first final discharge on or after filing, for each case that has one."""
    return _find_first_date_by_code(
        cases, cleaned_movements, MovementCode.FINAL_DISCHARGE, "marco_baixa_definitiva"
    )


def _find_first_date_by_code(
    cases: DataFrame, movements: DataFrame, code: int, milestone: str
) -> DataFrame:
    candidates = movements.filter(f"movimento_codigo = {code}").select(
        "numero_processo", "movimento_codigo", "data_movimento"
    )
    return (
        cases.join(candidates.distinct(), "numero_processo")
        .filter(POST_FILING_MILESTONES[milestone])
        .groupBy("numero_processo")
        .agg(F.min("data_movimento").alias(milestone))
    )


def _earliest_date_sql(condition: str) -> str:
    return f"min(CASE WHEN {condition} THEN data_movimento END)"
