"""Deduplicate captures to the latest per case, parse them, and build the tables derived from cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.domain import CURRENT_LAW, CURRENT_LAW_START, FORMER_LAW
from caseflow.functions.dates import parse_filing_date
from caseflow.functions.stats import count_where
from caseflow.operators.frames import aggregate_by
from caseflow.operators.joins import split_by_keys
from caseflow.operators.json_objects import STRICT_JSON_OPTIONS, CORRUPT_RECORD_COLUMN
from caseflow.operators.ranking import first_per_key
from caseflow.plans.silver.documents import (
    flatten_documents,
    flatten,
    validate_captures,
    filter_valid_captures,
)
from caseflow.sources.schemas import MOVEMENT, case_document_schema
from caseflow.storage.workspace import materialize

# Captures of a case are ranked by these columns, descending with nulls last. All rows of a load share
# one ingestion timestamp, so tie-breakers are needed to make deduplication deterministic.
HEADER_RANK_COLUMNS = ("ingestion_timestamp", "grau_jurisdicao", "doc_id")
CAPTURE_RANK_COLUMNS = (*HEADER_RANK_COLUMNS, "raw_payload", "tribunal_origem")

_SUBJECT_COLUMNS = ("assunto_codigo", "assunto_nome")


def get_latest_captures(validated: DataFrame) -> DataFrame:
    """Return the case number and ranking columns of the top-ranked valid capture for each case."""
    return first_per_key(
        _select_rank_columns(filter_valid_captures(validated)),
        ["numero_processo"],
        _descending_order(CAPTURE_RANK_COLUMNS),
    )


def build_cases_and_rejects(captures: DataFrame) -> DataFrame:
    """Return the :func:`build_current_cases` rows and all invalid captures with their ``reason``, in one payload scan."""
    candidates = _select_rank_columns(validate_captures(captures), "reason")
    # Give each invalid capture a unique key so that deduplication keeps all of them.
    keyed = candidates.withColumn(
        "reject", F.when(F.isnotnull("reason"), F.monotonically_increasing_id())
    )
    parsed = parse_cases(
        first_per_key(
            keyed,
            ["numero_processo", "reject"],
            _descending_order(CAPTURE_RANK_COLUMNS),
        ).drop("reject")
    )
    return parsed.withColumn(
        "raw_payload", F.when(F.isnotnull("reason"), F.col("raw_payload"))
    )


def parse_cases(
    latest_captures: DataFrame, movement_schema: str = MOVEMENT
) -> DataFrame:
    """Parse the full payloads of the latest captures and add the filing date and legal regime."""
    schema = StructType.fromDDL(case_document_schema(movement_schema)).add(
        CORRUPT_RECORD_COLUMN, "string"
    )
    flattened = flatten(
        latest_captures.withColumn(
            "doc", F.from_json("raw_payload", schema, STRICT_JSON_OPTIONS)
        ),
        movement_schema,
    )
    return with_legal_regime(
        flattened.withColumn(
            "data_ajuizamento", parse_filing_date("data_ajuizamento_raw")
        )
    )


def build_current_cases(captures: DataFrame) -> DataFrame:
    """Return the latest typed record for each case. Superseded captures have only their header parsed."""
    return parse_cases(get_latest_captures(validate_captures(captures)))


def with_legal_regime(cases: DataFrame) -> DataFrame:
    """Add a flag for cases filed under the current law (null if undated) and the applicable law's name."""
    is_current_law_sql = f"data_ajuizamento >= DATE'{CURRENT_LAW_START}'"
    regime_sql = f"if({is_current_law_sql}, '{CURRENT_LAW}', '{FORMER_LAW} (legado)')"
    return cases.withColumns(
        {
            "escopo_lei_atual": F.expr(is_current_law_sql),
            "regime_legal": F.expr(regime_sql),
        }
    )


def build_latest_capture_report(captures: DataFrame) -> DataFrame:
    """Report each case's latest capture, with counts of discarded captures and ingestion timestamp ties."""
    return _summarise_cases(captures).selectExpr(
        "numero_processo",
        "doc_id",
        "winner.tribunal_origem",
        "ingestion_timestamp",
        "grau_jurisdicao",
        "winner.qtd_movimentos",
        "captures - 1 AS qtd_descartadas",
        "in_last_load - 1 AS qtd_empates",
    )


def recapture_audit(captures: DataFrame) -> DataFrame:
    """Measure the data lost by keeping only each case's latest capture, grouped by that capture's court.

    Captures with the same case number may be separate records from different jurisdiction levels or
    classes rather than versions of one record. ``historico_encurtado`` counts the cases in which a
    discarded capture had more movements than the retained one.
    """
    return aggregate_by(
        _summarise_cases(captures),
        F.col("winner.tribunal_origem").alias("tribunal_origem"),
        processos=F.count("*"),
        recapturados=count_where("captures > 1"),
        graus_divergentes=count_where("lowest_level <> highest_level"),
        classes_divergentes=count_where("lowest_class <> highest_class"),
        historico_encurtado=count_where("most_movements > winner.qtd_movimentos"),
    )


def unit_name_variants(cases: DataFrame) -> DataFrame:
    """Count cases for each name and municipality variant of a court unit."""
    court = F.col("tribunal_origem").alias("tribunal_sigla")
    variants = cases.groupBy(
        "orgao_julgador_codigo", "orgao_julgador_nome", court, "municipio_ibge_codigo"
    )
    return variants.agg(F.count("*").alias("qtd_processos"))


def case_subject_bridge(cases: DataFrame) -> DataFrame:
    """Return one row per case and distinct subject; a case with no subjects gets one row with a null subject.

    ``cases`` has one row per case, so subjects are deduplicated within the array to avoid a shuffle.
    """
    subjects_sql = "transform(assuntos, s -> struct(s.codigo AS assunto_codigo, s.nome AS assunto_nome))"
    return cases.selectExpr(
        "numero_processo", f"inline_outer(array_distinct({subjects_sql}))"
    )


def subject_catalog(bridge: DataFrame) -> DataFrame:
    """Return each subject in the output of :func:`case_subject_bridge` with its case count."""
    return bridge.groupBy(*_SUBJECT_COLUMNS).agg(F.count("*").alias("qtd_processos"))


def _descending_order(columns: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(column) for column in columns]


def _select_rank_columns(validated: DataFrame, *extra_columns: str) -> DataFrame:
    header_exprs = (
        "doc.numeroProcesso AS numero_processo",
        "doc.grau AS grau_jurisdicao",
        "doc.id AS doc_id",
    )
    return validated.selectExpr("*", *header_exprs).select(
        "numero_processo", *CAPTURE_RANK_COLUMNS, *extra_columns
    )


def _summarise_cases(captures: DataFrame) -> DataFrame:
    """Aggregate the valid captures per case, adding the latest capture's header, court and movement count.

    Captures are ranked by header. Payloads are looked up by hash and compared only when the
    top-ranked captures tie on the header but differ in court or movement count.
    """
    header = F.struct(*HEADER_RANK_COLUMNS).alias("header")
    attributes = F.struct("tribunal_origem", "qtd_movimentos")
    summary_columns = ("numero_processo", header, attributes.alias("outcome"))
    hashed = captures.withColumn("hash", F.xxhash64("raw_payload"))
    capture_metadata = materialize(
        flatten_documents(hashed).select(*summary_columns, "classe_codigo", "hash")
    )
    cases = materialize(_rank_by_header(capture_metadata))

    tied_keys = cases.filter("outcome <> rival_outcome").select(
        "numero_processo", "header"
    )
    _, candidates = split_by_keys(
        hashed,
        capture_metadata.join(tied_keys, tied_keys.columns, "left_semi").select("hash"),
    )
    parsed_candidates = flatten_documents(candidates).select(
        *summary_columns, "raw_payload"
    )
    resolved_ties = first_per_key(
        parsed_candidates,
        tied_keys.columns,
        _descending_order(["raw_payload", "outcome"]),
    )
    cases = cases.join(
        resolved_ties.selectExpr(*tied_keys.columns, "outcome AS decided"),
        tied_keys.columns,
        "left",
    )
    return cases.selectExpr("*", "header.*", "coalesce(decided, outcome) AS winner")


def _rank_by_header(capture_metadata: DataFrame) -> DataFrame:
    """Aggregate captures by header, then load, then case, keeping the top-ranked header's min and max ``outcome``."""
    agg_specs = {
        "lowest_level": (F.min, "header.grau_jurisdicao"),
        "highest_level": (F.max, "header.grau_jurisdicao"),
        "lowest_class": (F.min, "classe_codigo"),
        "highest_class": (F.max, "classe_codigo"),
        "most_movements": (F.max, "outcome.qtd_movimentos"),
    }
    initial_aggs = {
        name: agg_func(column) for name, (agg_func, column) in agg_specs.items()
    }
    rollup_aggs = {
        name: agg_func(name) for name, (agg_func, _) in agg_specs.items()
    } | {"captures": F.sum("captures")}
    header_summary = F.struct(
        "header",
        F.min("outcome").alias("outcome"),
        F.max("outcome").alias("rival_outcome"),
    )
    by_header = aggregate_by(
        capture_metadata,
        "numero_processo",
        "header",
        best=header_summary,
        captures=F.count("*"),
        **initial_aggs,
    )
    by_load = aggregate_by(
        by_header,
        "numero_processo",
        "header.ingestion_timestamp",
        best=F.max("best"),
        **rollup_aggs,
    )
    latest_load = F.max(F.struct("best", F.col("captures").alias("in_last_load")))
    by_case = aggregate_by(
        by_load, "numero_processo", latest=latest_load, **rollup_aggs
    )
    return by_case.select(
        "numero_processo", "latest.best.*", "latest.in_last_load", *rollup_aggs
    )
