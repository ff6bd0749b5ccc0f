"""Duration of the stay period, during which a company in recovery is protected from its creditors.

The stay end date is rarely recorded, so duration is estimated in three ways: from cases with a
recorded end date, from an upper bound, and from a survival curve that also includes open cases.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import LEGAL_STAY_DAYS, OBSERVATION_END
from caseflow.functions.stats import count_where, mean, median, percent, percentile
from caseflow.operators.frames import aggregate_by
from caseflow.operators.histograms import survival_curve
from caseflow.plans.gold.populations import IS_RECOVERY


def stay_duration(mart: DataFrame) -> DataFrame:
    """Summarise the duration of stays with recorded start and end dates."""
    duration_col = "dias_stay_period"
    return aggregate_by(
        mart.filter(IS_RECOVERY),
        com_processamento=F.count("data_processamento_efetivo"),
        com_fim_stay=F.count(duration_col),
        pct_acima_180=percent(
            count_where(f"{duration_col} > {LEGAL_STAY_DAYS}"), F.count(duration_col)
        ),
        media_dias=mean(duration_col),
        mediana_dias=median(duration_col),
        p90_dias=percentile(duration_col, 0.9),
    )


def stay_upper_bound(mart: DataFrame) -> DataFrame:
    """Summarise days from grant to case end, an upper bound on stay duration."""
    upper_bound_col = "dias_stay_limite_superior"
    return aggregate_by(
        mart.filter(IS_RECOVERY),
        com_cota=F.count(upper_bound_col),
        media_cota=mean(upper_bound_col),
        mediana_cota=median(upper_bound_col),
        p90_cota=percentile(upper_bound_col, 0.9),
        pct_cota_acima_180=percent(
            count_where(f"{upper_bound_col} > {LEGAL_STAY_DAYS}"),
            F.count(upper_bound_col),
        ),
    )


def compute_stay_survival(
    mart: DataFrame, observed_until: date = OBSERVATION_END
) -> DataFrame:
    """Compute the survival curve of stay duration in days, by court unit type.

    A stay with no recorded end date is right-censored at the end of the case or of the observation period.
    """
    grant_col = "data_processamento_efetivo"
    cutoff = f"DATE'{observed_until}'"
    durations = mart.filter(
        f"{IS_RECOVERY} AND {grant_col} <= {cutoff} AND (data_fim_stay < {grant_col}) IS NOT TRUE"
    ).selectExpr(
        "eh_especializada",
        f"coalesce(dias_stay_period, dias_stay_limite_superior, datediff({cutoff}, {grant_col})) AS dias",
        "dias_stay_period IS NOT NULL AS ended",
    )
    curve = survival_curve(durations, ["eh_especializada"], "dias", "ended")
    return curve.withColumnsRenamed(
        {"at_risk": "em_risco", "endings": "terminados", "survival": "sobrevivencia"}
    )
