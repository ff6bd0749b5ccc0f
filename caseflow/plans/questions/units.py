"""Duration comparisons of specialised and general court units, plus backlog and dormancy metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.domain import OBSERVATION_END, SCOPE_START
from caseflow.functions.stats import (
    count_where,
    mean,
    median,
    null_if_negative,
    percent,
    percentile,
    ratio,
)
from caseflow.operators.frames import literal_frame, aggregate_by
from caseflow.operators.histograms import mann_whitney
from caseflow.plans.gold.populations import IS_RECOVERY

# Durations to compare, as a mapping of reported metric name to column name.
COMPARED_DURATIONS = {
    "processamento": "dias_distribuicao_processamento",
    "duracao_total": "dias_duracao_processo_total",
}

# An effect is large if the probability of being faster is at least this many percentage points from 50%.
LARGE_EFFECT_POINTS = 14

# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

# An open case counts as dormant once it has been idle for more than this many days.
DORMANT_AFTER_DAYS = 730


def type_contrast(mart: DataFrame) -> DataFrame:
    """Compute coverage and duration statistics for recoveries in specialised, general and unknown units."""
    days_to_grant_col, total_days_col = COMPARED_DURATIONS.values()
    return aggregate_by(
        mart.filter(IS_RECOVERY).withColumn(
            "days", null_if_negative(days_to_grant_col)
        ),
        "eh_especializada",
        total_rj=F.count("*"),
        com_processamento=F.count(days_to_grant_col),
        pct_cobertura_proc=percent(F.count(days_to_grant_col), F.count("*")),
        p25_proc=percentile("days", 0.25),
        mediana_proc=median("days"),
        p90_proc=percentile("days", 0.9),
        media_proc=mean("days"),
        com_duracao_total=F.count(total_days_col),
        mediana_duracao=median(total_days_col),
        p90_duracao=percentile(total_days_col, 0.9),
        media_duracao=mean(total_days_col),
    )


def effect_size(mart: DataFrame) -> DataFrame:
    """Compute the probability that a recovery in a specialised unit is faster than one in a general unit.

    ``pares`` is null only if the pair count overflows a bigint; the probability is still computed.
    """
    metrics = literal_frame(
        mart.sparkSession, [(name,) for name in COMPARED_DURATIONS], "metrica string"
    )
    doubled_pair_count = F.expr("2 * pairs")
    return metrics.join(_compare_unit_types(mart, []), "metrica", "left").select(
        "metrica",
        F.expr("try_cast(coalesce(pairs, 0) AS bigint) AS pares"),
        ratio(F.col("half_wins"), doubled_pair_count, places=3).alias(
            "p_esp_mais_rapida"
        ),
        ratio(F.expr("abs(half_wins - pairs)"), doubled_pair_count, places=3).alias(
            "distancia_de_05"
        ),
    )


def compute_effect_size_by_court(mart: DataFrame) -> DataFrame:
    """Compute :func:`effect_size` within each court. ``mart`` must include ``tribunal_origem``."""
    comparisons = _compare_unit_types(mart, ["tribunal_origem"]).filter("pairs > 0")
    return comparisons.select(
        "tribunal_origem",
        "metrica",
        F.expr("n_first AS n_especializada"),
        F.expr("n_second AS n_generica"),
        F.expr("try_cast(pairs AS bigint) AS pares"),
        ratio(F.col("half_wins"), F.expr("2 * pairs"), places=3).alias(
            "p_esp_mais_rapida"
        ),
        F.expr(
            f"abs(half_wins - pairs) * 50 >= pairs * {LARGE_EFFECT_POINTS} AS efeito_grande"
        ),
    )


def compute_significance(mart: DataFrame) -> DataFrame:
    """Test the significance of :func:`effect_size` with a Mann-Whitney U test for each compared duration.

    ``z`` is positive if specialised units are faster. Durations that can't be tested are omitted.
    """
    return (
        _compare_unit_types(mart, [])
        .filter("z_score IS NOT NULL")
        .selectExpr(
            "metrica",
            "n_first AS n_especializada",
            "n_second AS n_generica",
            "round(z_score, 3) AS z",
            f"abs(z_score) >= {CRITICAL_Z} AS significativo",
        )
    )


def duration_by_outcome(mart: DataFrame) -> DataFrame:
    """Compute the median total duration and stay period of closed recoveries, per outcome."""
    return aggregate_by(
        mart.filter(f"{IS_RECOVERY} AND dias_duracao_processo_total >= 0"),
        "cenario_desfecho",
        n=F.count("*"),
        mediana_total=median("dias_duracao_processo_total"),
        mediana_stay=median("dias_stay_period"),
    )


def compute_backlog_by_year(
    timeline: DataFrame,
    first_year: int = SCOPE_START.year,
    last_year: int = OBSERVATION_END.year,
) -> DataFrame:
    """Count filed, closed and open cases per unit, for every year since its first filing.

    ``timeline`` must include each case's court and unit. A closure dated before the filing counts in
    the filing year, so the backlog is never negative.
    """
    unit_keys = ["tribunal_origem", "orgao_julgador_codigo"]
    filing_year_sql = "year(data_ajuizamento)"
    end_year_sql = f"CASE WHEN evento_fim IS NOT NULL THEN greatest(year(evento_fim), {filing_year_sql}) END"
    backlog_changes = (
        timeline.filter(
            f"orgao_julgador_codigo IS NOT NULL AND {filing_year_sql} BETWEEN {first_year} AND {last_year}"
        )
        .selectExpr(
            *unit_keys,
            f"stack(2, {filing_year_sql}, 1, 0, {end_year_sql}, 0, 1) AS (year, filings, endings)",
        )
        .filter(f"year <= {last_year}")
    )
    unit_window = Window.partitionBy(*unit_keys).orderBy("year")
    active_years = aggregate_by(
        backlog_changes,
        *unit_keys,
        "year",
        filings=F.sum("filings"),
        endings=F.sum("endings"),
    ).withColumns(
        {
            "acervo": F.sum(F.expr("filings - endings")).over(unit_window),
            "next_year": F.lead("year", default=last_year + 1).over(unit_window),
        }
    )
    return active_years.selectExpr(
        "*", "explode(sequence(year, next_year - 1)) AS ano"
    ).selectExpr(
        *unit_keys,
        "ano",
        "if(ano = year, filings, 0) AS ajuizados",
        "if(ano = year, endings, 0) AS encerrados",
        "acervo",
    )


def compute_dormancy(
    timeline: DataFrame, movements: DataFrame, observed_until: date = OBSERVATION_END
) -> DataFrame:
    """Compute open case counts and idle time per court.

    An open case with no movement for years has either stalled or closed without a record, and
    either way it skews the durations. Idle time is measured from the filing date or, if later, the
    last dated movement in the observation period. ``movements`` must already be cleaned, and
    ``timeline`` must include each case's court.
    """
    cutoff = f"DATE'{observed_until}'"
    last_movement_dates = aggregate_by(
        movements,
        "numero_processo",
        last_move=F.expr(
            f"max(data_movimento) FILTER (WHERE data_movimento <= {cutoff})"
        ),
    )
    open_cases = (
        timeline.filter(f"evento_fim IS NULL AND data_ajuizamento <= {cutoff}")
        .join(last_movement_dates, "numero_processo", "left")
        .withColumn(
            "idle", F.expr(f"datediff({cutoff}, greatest(last_move, data_ajuizamento))")
        )
    )
    dormant_count = count_where(f"idle > {DORMANT_AFTER_DAYS}")
    return aggregate_by(
        open_cases,
        "tribunal_origem",
        ativos=F.count("*"),
        sem_movimento_datado=count_where("last_move IS NULL"),
        parados=dormant_count,
        pct_parados=percent(dormant_count, F.count("*")),
        mediana_dias_parado=median("idle"),
    )


def _compare_unit_types(mart: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    measures = [
        F.col(column).alias(name) for name, column in COMPARED_DURATIONS.items()
    ]
    durations = mart.filter(IS_RECOVERY).unpivot(
        [*group_columns, "eh_especializada"], measures, "metrica", "days"
    )
    return mann_whitney(
        durations.filter("days >= 0"),
        [*group_columns, "metrica"],
        "days",
        "eh_especializada",
    )
