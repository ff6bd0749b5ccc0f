"""Summary statistics across all cases: filing cohorts, durations, and movement timing and transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where, null_if_negative, ratio
from caseflow.operators.frames import compute_once, aggregate_by
from caseflow.operators.histograms import weighted_percentile, with_cumulative_weight
from caseflow.operators.sequences import compute_transitions
from caseflow.plans.gold.dimensions import FILED_IN_CALENDAR

DURATIONS = (
    "dias_distribuicao_processamento",
    "dias_stay_period",
    "dias_stay_limite_superior",
    "dias_ate_convolucao",
    "dias_duracao_falencia",
    "dias_duracao_processo_total",
)
PERCENTILES = (25, 50, 90)


def compute_cohort_totals(timeline: DataFrame) -> DataFrame:
    """Roll up case and outcome counts by filing year, court and class; ``nivel`` is the number of grouped columns.

    ``timeline`` must include the court and class columns.
    """
    cohort_cols = ("ano", "tribunal_sigla", "classe_codigo")
    cohort_stats = aggregate_by(
        timeline.withColumn("days", null_if_negative("dias_tramitacao_total")),
        F.expr(f"CASE WHEN {FILED_IN_CALENDAR} THEN year(data_ajuizamento) END AS ano"),
        F.expr("tribunal_origem AS tribunal_sigla"),
        F.expr("CAST(classe_codigo AS bigint) AS classe_codigo"),
        processos=F.count("*"),
        deferidos=F.sum("ind_deferido"),
        falencias=F.sum("ind_falencia"),
        encerrados=F.sum("ind_processo_encerrado"),
        days=F.sum("days"),
        measured=F.count("days"),
    )
    totals = cohort_stats.rollup(*cohort_cols).agg(
        F.expr(f"{len(cohort_cols)} - bit_count(grouping_id()) AS nivel"),
        *(
            F.sum(name).alias(name)
            for name in ("processos", "deferidos", "falencias", "encerrados")
        ),
        ratio(F.sum("days"), F.sum("measured"), places=1).alias("media_dias_total"),
    )
    return totals.selectExpr("nivel", "* EXCEPT (nivel)")


def compute_duration_percentiles(mart: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate percentiles of each non-negative duration per class, with rank error at most ``n / accuracy``."""
    durations = mart.unpivot(
        ["classe_codigo"], list(DURATIONS), "medida", "days"
    ).filter("days >= 0")
    summary = aggregate_by(
        durations,
        F.expr("CAST(classe_codigo AS bigint) AS classe_codigo"),
        "medida",
        n=F.count("*"),
        sketch=F.percentile_approx(
            "days", [percentile / 100 for percentile in PERCENTILES], accuracy
        ),
    )
    percentile_exprs = (
        f"sketch[{index}] AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    )
    return summary.selectExpr("* EXCEPT (sketch)", *percentile_exprs)


def compute_movement_timing(
    cleaned_movements: DataFrame, cases: DataFrame
) -> DataFrame:
    """Compute percentiles of days from filing to movement, by case class and movement code.

    With thousands of groups, a histogram of days is cheaper than a quantile sketch and gives exact results.
    """
    group_cols = ("classe_codigo", "movimento_codigo")
    coded_movements = cleaned_movements.filter("movimento_codigo IS NOT NULL")
    # Pre-aggregate to limit join skew: even a very large case has at most one row per code and day.
    daily_counts = aggregate_by(
        coded_movements,
        "numero_processo",
        "movimento_codigo",
        "data_movimento",
        count=F.count("data_movimento"),
    )
    dated_counts = daily_counts.filter("count > 0").join(
        cases.filter("data_ajuizamento IS NOT NULL"), "numero_processo"
    )
    days_since_filing = F.datediff("data_movimento", "data_ajuizamento")
    histogram = aggregate_by(
        dated_counts,
        *group_cols,
        days_since_filing.alias("days"),
        movements=F.sum("count"),
    )
    return aggregate_by(
        with_cumulative_weight(histogram, group_cols, "days", "movements"),
        *group_cols,
        n=F.sum("movements"),
        **{
            f"p{percentile}": weighted_percentile("days", percentile)
            for percentile in PERCENTILES
        },
    )


def estimate_active_cases(
    cleaned_movements: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count movements and estimate distinct cases per court and year; a null year marks the all-years total."""
    dated_movements = compute_once(
        cleaned_movements, "ano", F.year("data_movimento")
    ).filter("ano IS NOT NULL")
    grouping_sets = [["tribunal_origem", "ano"], ["tribunal_origem"]]
    return dated_movements.groupingSets(grouping_sets, "tribunal_origem", "ano").agg(
        F.count("*").alias("movimentos"),
        F.approx_count_distinct("numero_processo", relative_error).alias(
            "processos_aprox"
        ),
    )


def compute_movement_transitions(cleaned_movements: DataFrame) -> DataFrame:
    """Summarise transitions between consecutive movement codes in a case: frequency, distinct cases and elapsed days."""
    transition_cols = ("from_label", "to_label")
    transitions = compute_transitions(
        cleaned_movements,
        "numero_processo",
        "data_movimento",
        "movimento_codigo",
        occurrence="nth",
    )
    histogram = aggregate_by(
        transitions,
        *transition_cols,
        "days",
        steps=F.count("*"),
        cases=count_where("nth = 1"),
    )
    return aggregate_by(
        with_cumulative_weight(histogram, transition_cols, "days", "steps"),
        F.expr("from_label AS codigo_origem"),
        F.expr("to_label AS codigo_destino"),
        passos=F.sum("steps"),
        processos=F.sum("cases"),
        media_dias=ratio(F.expr("sum(days * steps)"), F.sum("steps"), places=1),
        mediana_dias=weighted_percentile("days", 50),
    )
