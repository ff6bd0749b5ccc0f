"""Metrics for urgent relief requested within a recovery or in a standalone case that precedes one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.case_number import LINK_KEY, with_link_key
from caseflow.functions.stats import count_where, median, percent
from caseflow.functions.text import normalize_text_sql
from caseflow.operators.frames import compute_once, aggregate_by
from caseflow.operators.intervals import DateRange, count_events_in_ranges
from caseflow.operators.joins import splittable_join
from caseflow.plans.gold.populations import IS_RECOVERY, IS_RELIEF_CASE

# Regexes for mentions, denials and grants of urgent relief. Input must be lowercase with accents stripped.
RELIEF_PATTERN = r"\b(tutelas?|liminar(es)?)\b"
DENIAL_PATTERN = r"\b(nao[\s-]+(\w+\s+)?(conced|concess|def[ei]r)|indef[ei]r|(de)?neg(ad|ou|o\b|a\b))"
GRANT_PATTERN = r"\b(conced|concess|def[ei]r)"


def incidence(mart: DataFrame) -> DataFrame:
    """Count recoveries with an urgent relief ruling and summarise days from filing to the first ruling."""
    relief_col = "data_primeira_tutela"
    return aggregate_by(
        mart.filter(IS_RECOVERY).withColumn(
            "days", F.datediff(relief_col, "data_ajuizamento")
        ),
        total_rj=F.count("*"),
        com_tutela=F.count(relief_col),
        pct_rj_com_tutela=percent(F.count(relief_col), F.count("*")),
        tutela_no_ajuizamento=count_where("days = 0"),
        mediana_dias_ajuizamento_tutela=median("days"),
        com_tutela_sem_processamento_datado=count_where(
            f"{relief_col} IS NOT NULL AND data_processamento_efetivo IS NULL"
        ),
    )


def case_precedence(mart: DataFrame) -> DataFrame:
    """Count standalone relief cases, their links to recoveries, and the links where the relief case was filed first."""
    return count_events_in_ranges(
        with_link_key(mart),
        LINK_KEY,
        is_event=IS_RELIEF_CASE,
        day="data_ajuizamento",
        totals={"total_tutelas_autonomas": IS_RELIEF_CASE},
        ranges={
            "vinculadas_a_rj": DateRange(IS_RECOVERY),
            "antecedentes": DateRange(IS_RECOVERY, last_day="data_ajuizamento"),
        },
    )


def compute_grant_rate(cases: DataFrame, cleaned_movements: DataFrame) -> DataFrame:
    """Compute the relief grant rate for recoveries, relief cases preceding a linked recovery, and other relief cases.

    A case counts as granted if any ruling from :func:`classify_rulings` grants relief, and as denied if it has
    a denial and no grant. Rulings that match neither pattern are excluded from the rate.
    """
    ruling_flags = aggregate_by(
        classify_rulings(cleaned_movements),
        "numero_processo",
        conceded=F.bool_or("concedes"),
        denied=F.bool_or("denies"),
    )
    return aggregate_by(
        _assign_relief_route(with_link_key(cases)).join(
            ruling_flags, "numero_processo", "left"
        ),
        "via",
        processos=F.count("*"),
        com_decisao=F.count("conceded"),
        concedidas=count_where("conceded"),
        negadas=count_where("denied AND NOT conceded"),
        taxa_concessao_pct=percent(
            count_where("conceded"), count_where("conceded OR denied")
        ),
    )


def classify_rulings(cleaned_movements: DataFrame) -> DataFrame:
    """Select urgent relief movements and flag grants and denials from name and complements. Denials take precedence."""
    relief_movements = compute_once(
        cleaned_movements, "name", F.expr(normalize_text_sql("movimento_nome"))
    ).filter(F.col("name").rlike(RELIEF_PATTERN))
    ruling_text = F.concat_ws(
        " ", "name", F.expr(normalize_text_sql("complementos_txt"))
    )
    matches_denial = ruling_text.rlike(DENIAL_PATTERN)
    matches_grant = ruling_text.rlike(GRANT_PATTERN)
    return relief_movements.select(
        "numero_processo",
        matches_denial.alias("denies"),
        (matches_grant & ~matches_denial).alias("concedes"),
    )


def _assign_relief_route(cases: DataFrame) -> DataFrame:
    recoveries = cases.filter(IS_RECOVERY)
    latest_filings = aggregate_by(
        recoveries, *LINK_KEY, last_filing=F.max("data_ajuizamento")
    )
    relief_cases = splittable_join(
        cases.filter(IS_RELIEF_CASE), latest_filings, LINK_KEY, "left"
    ).selectExpr(
        "numero_processo",
        "if(data_ajuizamento <= last_filing, 'processo antecedente', 'processo autonomo') AS via",
    )
    return relief_cases.unionByName(
        recoveries.selectExpr("numero_processo", "'na recuperacao' AS via")
    )
