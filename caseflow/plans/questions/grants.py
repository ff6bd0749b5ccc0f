"""Time from filing to the processing grant of a recovery, with coverage and sensitivity checks."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import ROUTINE_ORDER_WINDOW, GrantSource
from caseflow.functions.stats import (
    count_where,
    mean,
    median,
    null_if_negative,
    percent,
    percentile,
)
from caseflow.operators.frames import aggregate_by
from caseflow.plans.gold.lifecycle import GRANT_PRECEDENCE
from caseflow.plans.gold.milestones import (
    CATEGORY_MILESTONES,
    get_distinct_milestone_candidates,
    routine_order_window_sql,
    with_milestones,
)
from caseflow.plans.gold.populations import IS_RECOVERY
from caseflow.plans.silver.cases import with_legal_regime

DAYS_TO_GRANT = "dias_distribuicao_processamento"


def grant_duration(mart: DataFrame) -> DataFrame:
    """Summarise days from filing to grant. Negative durations are counted but excluded from the statistics."""
    return aggregate_by(
        _select_recoveries(mart),
        total_rj=F.count("*"),
        com_marco_identificavel=F.count(DAYS_TO_GRANT),
        excl_negativos=count_where(f"{DAYS_TO_GRANT} < 0"),
        qtd_processos=F.count("days"),
        minimo_dias=F.min("days"),
        media_dias=mean("days"),
        mediana_dias=median("days"),
        p90_dias=percentile("days", 0.9),
    )


def window_edges(mart: DataFrame) -> DataFrame:
    """Count grants exactly on a bound of the routine-order window and summarise durations excluding them."""
    min_days, max_days = ROUTINE_ORDER_WINDOW
    non_boundary_days = F.expr(
        f"CASE WHEN {DAYS_TO_GRANT} NOT IN ({min_days}, {max_days}) THEN {DAYS_TO_GRANT} END"
    )
    grant_count = F.count(DAYS_TO_GRANT)
    count_at_min = count_where(f"{DAYS_TO_GRANT} = {min_days}")
    count_at_max = count_where(f"{DAYS_TO_GRANT} = {max_days}")
    return aggregate_by(
        mart.filter(IS_RECOVERY).withColumn("off_edge", non_boundary_days),
        total_com_marco=grant_count,
        no_piso_15=count_at_min,
        no_teto_180=count_at_max,
        pct_piso=percent(count_at_min, grant_count),
        pct_teto=percent(count_at_max, grant_count),
        media_sem_bordas=mean("off_edge"),
        mediana_sem_bordas=median("off_edge"),
    )


def compute_coverage_by_court(mart: DataFrame) -> DataFrame:
    """Compute grant date coverage per court, broken down by source. ``mart`` must include ``tribunal_origem``."""
    return aggregate_by(
        _select_recoveries(mart),
        "tribunal_origem",
        total_rj=F.count("*"),
        via_texto=count_where(f"fonte_deferimento = '{GrantSource.WORDING}'"),
        via_codigo=count_where(f"fonte_deferimento = '{GrantSource.CODE}'"),
        via_proxy=count_where(f"fonte_deferimento = '{GrantSource.ROUTINE_ORDER}'"),
        sem_marco=count_where("fonte_deferimento IS NULL"),
        pct_cobertura=percent(F.count("fonte_deferimento"), F.count("*")),
        mediana_dias=median("days"),
    )


def compute_window_sensitivity(
    cases: DataFrame,
    classified_events: DataFrame,
    lower_bounds: Sequence[int] = (7, 15, 30),
    upper_bounds: Sequence[int] = (90, 180, 365),
) -> DataFrame:
    """Compute grant coverage and duration for each combination of routine-order window bounds.

    Grant dates for all windows are derived in a single join and aggregated in a single pass.
    """
    windows = {
        f"order_{min_days}_{max_days}": (min_days, max_days)
        for min_days, max_days in product(lower_bounds, upper_bounds)
    }
    recorded_grant_cols = [
        GRANT_PRECEDENCE[source] for source in (GrantSource.WORDING, GrantSource.CODE)
    ]
    milestones = {name: CATEGORY_MILESTONES[name] for name in recorded_grant_cols}
    milestones |= {
        name: routine_order_window_sql(*bounds) for name, bounds in windows.items()
    }

    recoveries = (
        with_legal_regime(cases)
        .filter(IS_RECOVERY)
        .select("numero_processo", "data_ajuizamento")
    )
    recorded_grant_sql = f"coalesce({', '.join(recorded_grant_cols)})"
    grants = with_milestones(
        recoveries, get_distinct_milestone_candidates(classified_events), milestones
    ).withColumns(
        {
            f"days_{name}": null_if_negative(
                f"datediff(coalesce({recorded_grant_sql}, {name}), data_ajuizamento)"
            )
            for name in windows
        }
    )
    summaries = [
        F.struct(
            F.expr(f"{min_days} AS piso"),
            F.expr(f"{max_days} AS teto"),
            F.expr(f"count(coalesce({recorded_grant_sql}, {name})) AS com_marco"),
            F.expr(
                f"count(CASE WHEN {recorded_grant_sql} IS NULL THEN {name} END) AS via_proxy"
            ),
            mean(f"days_{name}").alias("media_dias"),
            median(f"days_{name}").alias("mediana_dias"),
        )
        for name, (min_days, max_days) in windows.items()
    ]
    return aggregate_by(grants, windows=F.array(*summaries)).select(F.inline("windows"))


def _select_recoveries(mart: DataFrame) -> DataFrame:
    return mart.filter(IS_RECOVERY).withColumn("days", null_if_negative(DAYS_TO_GRANT))
