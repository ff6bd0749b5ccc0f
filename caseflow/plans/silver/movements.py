"""Cleaning, deduplication and data quality profiling of the movement log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.domain import MovementCode
from caseflow.functions.dates import date_precision, parse_iso_date
from caseflow.functions.stats import count_where
from caseflow.operators.copies import deduplicate_with_counts
from caseflow.operators.frames import add_optimizer_barrier, literal_frame
from caseflow.operators.joins import salted_join

# Codes that the analysis depends on; any that are missing from the log are reported.
KEY_CODES = (
    MovementCode.FINAL_DISCHARGE,
    MovementCode.BANKRUPTCY_DECREE,
    MovementCode.EXTINCTION,
    MovementCode.SETTLEMENT_APPROVAL,
    MovementCode.ROUTINE_ORDER,
    MovementCode.GRANT,
)

# Derived columns, which can be recomputed instead of shuffled.
_FLAGS = {
    "precisao_suficiente": "precisao_data IN ('dia', 'dia_hora')",
    "sem_codigo": "movimento_codigo IS NULL",
}


def complement_text() -> Column:
    """Concatenate a movement's complements into a searchable string: ``name: description | name: description``."""
    entry_sql = "concat(coalesce(name, ''), ': ', coalesce(text, ''))"
    # Extracting the two fields outside the lambda lets Spark prune the third from the scan.
    return F.expr(
        f"concat_ws(' | ', zip_with(complementos.nome, complementos.descricao, (name, text) -> {entry_sql}))"
    )


def explode_movements(cases: DataFrame) -> DataFrame:
    """Explode typed cases into one row per movement. A case without movements keeps one row, at position 0."""
    return cases.select(
        "*", F.posexplode_outer("movimentos").alias("index", "movement")
    ).selectExpr(
        "numero_processo",
        "coalesce(index + 1, 0) AS posicao",
        "tribunal_origem",
        "classe_codigo AS classe_codigo_mov",
        "movement.codigo AS movimento_codigo",
        "movement.nome AS movimento_nome",
        "movement.dataHora AS data_hora_raw",
        "movement.complementosTabelados AS complementos",
    )


def clean_movements(movements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each movement's date, classify the date's precision and flatten the complements.

    Duplicates are retained. ``keep`` lists additional columns to pass through.
    """
    cleaned = movements.select(
        "numero_processo",
        "tribunal_origem",
        "classe_codigo_mov",
        "movimento_codigo",
        "movimento_nome",
        date_precision("data_hora_raw").alias("precisao_data"),
        parse_iso_date("data_hora_raw").alias("data_movimento"),
        complement_text().alias("complementos_txt"),
        *keep,
    )
    return _with_flags(cleaned)


def deduplicate_movements(
    cleaned: DataFrame, movements: DataFrame | None = None
) -> DataFrame:
    """Deduplicate identical rows and record their count in ``qtd_ocorrencias``.

    The shuffle key is the whole row, so a very large case is spread over all tasks without skew.
    The shuffle is sized by a scan of the case numbers. If ``cleaned`` was filtered by expensive rules,
    pass its source ``movements`` so that this scan doesn't have to evaluate them.
    """
    deduplicated = deduplicate_with_counts(
        cleaned.drop(*_FLAGS),
        "qtd_ocorrencias",
        "numero_processo",
        key_counts_from=movements,
    )
    # Without the barrier, downstream rules would merge into the aggregate and lowercase each string once per pattern.
    return _with_flags(add_optimizer_barrier(deduplicated, "qtd_ocorrencias"))


def movement_fact(movements: DataFrame) -> DataFrame:
    """Return one row per distinct cleaned movement, ignoring time of day and ingestion batch."""
    return deduplicate_movements(clean_movements(movements))


def with_filing_date(
    df: DataFrame, cases: DataFrame, how: str, movements: DataFrame
) -> DataFrame:
    """Join dated rows derived from ``movements`` to the class and filing date of their case.

    ``known_case`` is true for a match and null otherwise. Very large cases are salted to avoid skew.
    """
    filings = cases.selectExpr(
        "numero_processo", "classe_codigo", "data_ajuizamento", "true AS known_case"
    )
    # The partition ID spreads even exact duplicates and is stable across task retries.
    salt_columns = ["data_movimento", F.spark_partition_id()]
    return salted_join(
        df, filings, ["numero_processo"], salt_columns, how, key_counts_from=movements
    )


def profile_movement_quality(movements: DataFrame, cases: DataFrame) -> DataFrame:
    """Count duplicates, missing codes and dates, unmatched cases and pre-filing dates, per court and date precision."""
    return (
        with_filing_date(movement_fact(movements), cases, "left", movements)
        .groupBy("tribunal_origem", "precisao_data")
        .agg(
            F.count("*").alias("movimentos"),
            F.expr("sum(qtd_ocorrencias - 1) AS repeticoes"),
            count_where("sem_codigo").alias("qtd_sem_codigo"),
            count_where("data_movimento IS NULL").alias("qtd_sem_data"),
            count_where("known_case IS NULL").alias("qtd_sem_processo"),
            count_where("data_movimento < data_ajuizamento").alias(
                "qtd_antes_do_ajuizamento"
            ),
        )
    )


def count_code_name_variants(movements: DataFrame) -> DataFrame:
    """Count movements, including duplicates, for each name variant of each movement code."""
    coded_movements = movements.filter(
        "movimento_codigo IS NOT NULL AND movimento_nome IS NOT NULL"
    )
    return coded_movements.groupBy("movimento_codigo", "movimento_nome").agg(
        F.count("*").alias("movimentos")
    )


def collect_code_names(
    movements: DataFrame, expected_codes: Sequence[int] = KEY_CODES
) -> DataFrame:
    """Collect the distinct names of each movement code, with a not-found message for each missing expected code.

    A code's names are concatenated into one string; for high-cardinality codes, use :func:`count_code_name_variants`.
    """
    code_names = movements.filter("movimento_codigo IS NOT NULL").select(
        "movimento_codigo", "movimento_nome"
    )
    expected = literal_frame(
        movements.sparkSession,
        [(code,) for code in expected_codes],
        "movimento_codigo int",
    )
    concatenated_names = F.array_join(
        F.sort_array(F.collect_list("movimento_nome")), ", "
    )
    not_found_message = F.format_string(
        "(não encontrado: código %s)", "movimento_codigo"
    )
    return (
        code_names.distinct()
        .withColumn("occurs", F.lit(True))
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("movimento_codigo")
        .agg(
            F.count("movimento_nome").alias("qtd_nomes"),
            F.when(F.bool_or("occurs"), concatenated_names)
            .otherwise(not_found_message)
            .alias("nomes"),
        )
    )


def _with_flags(cleaned: DataFrame) -> DataFrame:
    columns = cleaned.columns
    insert_index = columns.index("complementos_txt")
    flag_exprs = [f"{condition} AS {name}" for name, condition in _FLAGS.items()]
    return cleaned.selectExpr(
        *columns[:insert_index], *flag_exprs, *columns[insert_index:]
    )
