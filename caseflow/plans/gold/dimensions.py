"""The four dimensions of the star schema: calendar, class, court unit and case."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.domain import CALENDAR_END, CALENDAR_START
from caseflow.functions.dates import date_key
from caseflow.functions.stats import count_where
from caseflow.functions.text import contains_any_sql
from caseflow.operators.concurrency import run_concurrently
from caseflow.operators.joins import LookupTable
from caseflow.operators.ranking import add_row_numbers
from caseflow.plans.gold import tables
from caseflow.plans.silver.cases import with_legal_regime

UNIT_KEY = ("orgao_julgador_codigo", "tribunal_origem")

# Substrings of a unit's name that identify it as specialised in business or insolvency law.
SPECIALISED_TERMS = ("falencia", "empresarial", "recupera")

FILED_IN_CALENDAR = (
    f"data_ajuizamento BETWEEN DATE'{CALENDAR_START}' AND DATE'{CALENDAR_END}'"
)


class Dimensions(NamedTuple):
    """The dimensions derived from case data. ``cases`` also includes ``eh_especializada``."""

    classes: DataFrame
    units: DataFrame
    cases: DataFrame


def build_calendar_dimension(spark: SparkSession) -> DataFrame:
    """Build the calendar dimension: one row per day, with its date parts."""
    day_offsets = spark.range((CALENDAR_END - CALENDAR_START).days + 1, numPartitions=1)
    dates = day_offsets.selectExpr(
        f"date_add(DATE'{CALENDAR_START}', CAST(id AS int)) AS data"
    )
    return dates.select(date_key("data").alias("sk_tempo"), "data").selectExpr(
        "*",
        "year(data) AS ano",
        "quarter(data) AS trimestre",
        "month(data) AS mes",
        "day(data) AS dia",
        "left(CAST(data AS string), 7) AS ano_mes",
        "if(month(data) <= 6, 1, 2) AS semestre",
    )


def count_filings_per_day(cases: DataFrame) -> DataFrame:
    """Return the calendar dimension with the number of cases filed on each day."""
    filings = (
        cases.filter(FILED_IN_CALENDAR)
        .groupBy(date_key("data_ajuizamento").alias("sk_tempo"))
        .count()
    )
    calendar = build_calendar_dimension(cases.sparkSession)
    return calendar.join(filings, "sk_tempo", "left").selectExpr(
        *calendar.columns, "coalesce(count, 0) AS qtd_ajuizamentos"
    )


def class_dimension(cases: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to the distinct (class code, class name) pairs."""
    return tables.CLASSES.conform(
        add_row_numbers(
            _get_distinct_classes(cases), ["classe_codigo", "classe_nome"], "sk_classe"
        )
    )


def is_specialised(name_col: str) -> Column:
    """Return whether a unit's name marks it as specialised. Accent-sensitive, so "falência" doesn't match."""
    return F.expr(contains_any_sql(f"lower({name_col})", *SPECIALISED_TERMS))


def get_court_units(cases: DataFrame) -> DataFrame:
    """Return one row per court unit with its most frequent name, breaking ties by the name that sorts first."""
    name_variants = (
        cases.filter("orgao_julgador_codigo IS NOT NULL")
        .groupBy(*UNIT_KEY, F.col("orgao_julgador_nome").alias("name"))
        .agg(
            F.count("*").alias("cases"),
            F.min("municipio_ibge_codigo").alias("municipality"),
        )
    )
    units = name_variants.groupBy(*UNIT_KEY).agg(
        F.expr(
            "min_by(struct(name, municipality), struct(name IS NULL, -cases, name)) AS chosen"
        ),
        F.count("name").alias("qtd_variantes_nome"),
    )
    return units.select(
        *UNIT_KEY,
        F.expr("chosen.name AS orgao_julgador_nome"),
        F.expr("chosen.municipality AS municipio_ibge_codigo"),
        "qtd_variantes_nome",
        is_specialised("chosen.name").alias("eh_especializada"),
    )


def build_unit_dimension(cases: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to the units from :func:`get_court_units`."""
    numbered = add_row_numbers(get_court_units(cases), UNIT_KEY, "sk_orgao_julgador")
    return tables.UNITS.conform(
        numbered.withColumnRenamed("tribunal_origem", "tribunal_sigla")
    )


def with_unit_type(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``eh_especializada`` to case rows, based on each unit's most frequent name across all ``cases``."""
    return _look_up(
        df,
        LookupTable(
            get_court_units(cases).select(*UNIT_KEY, "eh_especializada"), UNIT_KEY
        ),
    )


def build_dimensions(cases: DataFrame) -> Dimensions:
    """Assign surrogate keys to classes, units and cases, and add the foreign keys to each case.

    Both lookups are unique on their join key and are left-joined, so no case is dropped or duplicated.
    """
    case_attributes = cases.select(
        "numero_processo",
        *UNIT_KEY,
        "grau_jurisdicao",
        "classe_codigo",
        "classe_nome",
        "data_ajuizamento",
    )
    (classes, class_lookup), (units, unit_lookup), numbered = run_concurrently(
        cases.sparkSession,
        [
            lambda: _build_class_dimension_and_lookup(cases),
            lambda: _build_unit_dimension_and_lookup(cases),
            lambda: add_row_numbers(
                case_attributes, ["numero_processo"], "sk_processo"
            ),
        ],
    )
    case_dim = _look_up(
        numbered.withColumnRenamed("tribunal_origem", "tribunal_sigla"),
        class_lookup,
        unit_lookup,
    )
    filing_date_key = F.when(F.expr(FILED_IN_CALENDAR), date_key("data_ajuizamento"))
    case_dim = with_legal_regime(
        case_dim.withColumn("sk_tempo_ajuizamento", filing_date_key)
    )
    return Dimensions(
        classes, units, case_dim.select(*tables.CASES.columns, "eh_especializada")
    )


def audit_dimension_keys(cases: DataFrame) -> DataFrame:
    """Count, per court, the cases with a missing dimension key or an ambiguous class or unit name."""
    classes = (
        _get_distinct_classes(cases)
        .groupBy("classe_codigo")
        .agg(F.count("*").alias("class_names"))
    )
    units = get_court_units(cases).select(
        *UNIT_KEY, F.col("orgao_julgador_nome").alias("unit_name")
    )
    return (
        _look_up(
            cases, LookupTable(classes, ["classe_codigo"]), LookupTable(units, UNIT_KEY)
        )
        .groupBy(F.col("tribunal_origem").alias("tribunal_sigla"))
        .agg(
            F.count("*").alias("processos"),
            count_where("class_names IS NULL").alias("sem_classe"),
            count_where("orgao_julgador_codigo IS NULL").alias("sem_orgao"),
            count_where(f"({FILED_IN_CALENDAR}) IS NOT TRUE").alias("sem_tempo"),
            count_where("class_names > 1").alias("classe_ambigua"),
            count_where("orgao_julgador_nome <> unit_name").alias("grafia_divergente"),
        )
    )


def _get_distinct_classes(cases: DataFrame) -> DataFrame:
    return (
        cases.filter("classe_codigo IS NOT NULL")
        .select("classe_codigo", "classe_nome")
        .distinct()
    )


def _build_class_dimension_and_lookup(
    cases: DataFrame,
) -> tuple[DataFrame, LookupTable]:
    classes = class_dimension(cases)
    min_keys = classes.groupBy("classe_codigo").agg(
        F.min("sk_classe").alias("sk_classe")
    )
    return classes, LookupTable(min_keys, ["classe_codigo"])


def _build_unit_dimension_and_lookup(cases: DataFrame) -> tuple[DataFrame, LookupTable]:
    units = build_unit_dimension(cases)
    join_key = ["orgao_julgador_codigo", "tribunal_sigla"]
    return units, LookupTable(
        units.select(*join_key, "sk_orgao_julgador", "eh_especializada"), join_key
    )


def _look_up(cases: DataFrame, *lookups: LookupTable) -> DataFrame:
    for lookup in lookups:
        cases = lookup.join_to(cases, spread_by=["numero_processo"])
    return cases
