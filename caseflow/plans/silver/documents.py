"""Parse raw JSON captures into typed case records.

A capture is *valid* if its payload is a well-formed JSON object with a case number. Invalid captures
are quarantined; otherwise deduplication would collapse them into one case without a number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.domain import INSOLVENCY_SUBJECTS, SCOPE_START
from caseflow.functions.dates import parse_filing_date, filing_date_format
from caseflow.operators.json_objects import CORRUPT_RECORD_COLUMN, with_json_object
from caseflow.plans.bronze.load import CAPTURES
from caseflow.sources.documents import repair_array_fields
from caseflow.sources.schemas import PLACEHOLDER_STRUCT, case_document_schema

# The fields needed to validate captures and rank them for deduplication.
HEADER_SCHEMA = "struct<id: string, numeroProcesso: string, grau: string>"

# Maps each flattened column name to its source field in the document.
_FLAT_FIELDS = {
    "grau_jurisdicao": "grau",
    "classe_codigo": "classe.codigo",
    "classe_nome": "classe.nome",
    "sistema_processual": "sistema.nome",
    "formato_processo": "formato.nome",
    "data_ajuizamento_raw": "dataAjuizamento",
    "orgao_julgador_codigo": "orgaoJulgador.codigo",
    "orgao_julgador_nome": "orgaoJulgador.nome",
    "municipio_ibge_codigo": "orgaoJulgador.codigoMunicipioIBGE",
}


def validate_captures(captures: DataFrame, schema: str = HEADER_SCHEMA) -> DataFrame:
    """Add the parsed ``doc`` and a rejection ``reason``, which is null for valid captures."""
    reason = F.expr("""CASE WHEN raw_payload IS NULL THEN 'null_payload'
                WHEN doc IS NULL THEN 'not_json_object'
                WHEN coalesce(doc.numeroProcesso, '') = '' THEN 'no_case_number' END""")
    return with_json_object(captures, "doc", "raw_payload", schema).withColumn(
        "reason", reason
    )


def filter_invalid_captures(validated: DataFrame) -> DataFrame:
    """Return the invalid captures with their original columns and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(*CAPTURES.columns, "reason")


def filter_valid_captures(validated: DataFrame) -> DataFrame:
    """Return the captures that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def flatten(parsed: DataFrame, movement_schema: str) -> DataFrame:
    """Replace ``doc``, parsed with ``movement_schema``, with flat columns, its two arrays and their sizes."""
    fields = {"doc_id": "id", "numero_processo": "numeroProcesso", **_FLAT_FIELDS}
    arrays = repair_array_fields(
        "doc", "raw_payload", f"doc.{CORRUPT_RECORD_COLUMN}", movement_schema
    )
    flattened = parsed.select(
        *(
            column
            for column in parsed.columns
            if column != "doc" and column not in fields
        ),
        *(F.expr(f"doc.{field} AS {name}") for name, field in fields.items()),
        *(array.alias(name) for name, array in arrays.items()),
    )
    return flattened.selectExpr(
        "*", *(f"coalesce(array_size({name}), 0) AS qtd_{name}" for name in arrays)
    )


def flatten_documents(captures: DataFrame) -> DataFrame:
    """Flatten the valid captures. Movements are counted, but their fields aren't parsed."""
    return flatten(
        filter_valid_captures(
            validate_captures(captures, case_document_schema(PLACEHOLDER_STRUCT))
        ),
        PLACEHOLDER_STRUCT,
    )


def parse_documents(captures: DataFrame) -> DataFrame:
    """Return one flat, typed record per valid capture."""
    return flatten_documents(captures).select(
        "doc_id",
        "numero_processo",
        "tribunal_origem",
        "ingestion_timestamp",
        *_FLAT_FIELDS,
        "qtd_assuntos",
        "qtd_movimentos",
    )


def summarise_loads(captures: DataFrame) -> DataFrame:
    """Count all captures, plus the distinct cases and total movements in valid captures, per court and load."""
    documents = flatten(
        validate_captures(captures, case_document_schema(PLACEHOLDER_STRUCT)),
        PLACEHOLDER_STRUCT,
    )
    return documents.groupBy("tribunal_origem", "ingestion_timestamp").agg(
        F.count("*").alias("capturas"),
        F.count_distinct(F.when(F.isnull("reason"), F.col("numero_processo"))).alias(
            "processos"
        ),
        F.sum(F.when(F.isnull("reason"), F.col("qtd_movimentos")).otherwise(0)).alias(
            "movimentos"
        ),
    )


def profile_filing_dates(captures: DataFrame) -> DataFrame:
    """Return each distinct raw filing date in the valid captures with its parsed date, format and capture count."""
    raw_date_col = "data_ajuizamento_raw"
    documents = filter_valid_captures(
        validate_captures(
            captures, "struct<numeroProcesso: string, dataAjuizamento: string>"
        )
    )
    date_counts = documents.groupBy(
        F.col("doc.dataAjuizamento").alias(raw_date_col)
    ).agg(F.count("*").alias("qtd_capturas"))
    return date_counts.select(
        raw_date_col,
        parse_filing_date(raw_date_col).alias("data_ajuizamento"),
        filing_date_format(raw_date_col).alias("date_form"),
        "qtd_capturas",
    )


def filter_captures_in_scope(captures: DataFrame) -> DataFrame:
    """Return the valid captures filed within the research scope, with their lowest insolvency subject code."""
    subject_code = F.array_min(
        F.array_intersect("assuntos.codigo", F.lit(list(INSOLVENCY_SUBJECTS)))
    )
    return (
        flatten_documents(captures)
        .select(
            "doc_id",
            "numero_processo",
            "tribunal_origem",
            "ingestion_timestamp",
            parse_filing_date("data_ajuizamento_raw").alias("data_ajuizamento"),
            subject_code.alias("assunto_codigo"),
        )
        .filter(
            f"data_ajuizamento >= DATE'{SCOPE_START}' AND assunto_codigo IS NOT NULL"
        )
    )
