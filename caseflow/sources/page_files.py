"""Readers for search responses landed as JSON files, partitioned into ``tribunal=<court>`` directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.frames import compute_once
from caseflow.operators.json_objects import (
    STRICT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    extract_array_elements,
)
from caseflow.sources.documents import repair_array_fields
from caseflow.sources.schemas import MOVEMENT, PLACEHOLDER_STRUCT, case_document_schema
from caseflow.storage.files import escape_glob_path

HITS_PATH = ("hits", "hits")


def hit_schema(document_schema: str) -> str:
    """Return the schema of a search hit. The sort key uses variants because it mixes a number and a string."""
    return f"struct<_source: {document_schema}, sort: array<variant>>"


def envelope_schema(hit_type: str) -> str:
    """Return the schema of the search response envelope that wraps the hits."""
    return f"struct<hits: struct<hits: array<{hit_type}>>>"


def sort_millis(sort_column: str) -> Column:
    """Return the first element of a hit's sort key if it is a JSON integer, otherwise null."""
    first_element = f"get({sort_column}, 0)"
    return F.expr(
        f"CASE WHEN schema_of_variant({first_element}) = 'BIGINT' THEN CAST({first_element} AS bigint) END"
    )


def read_page_files(
    spark: SparkSession,
    root: str,
    movement_schema: str = MOVEMENT,
    page_per_file: bool = False,
) -> DataFrame:
    """Read page files into one row per hit: ``tribunal_origem``, the typed ``document`` and ``sort_ms``.

    Files contain one page per line or, with ``page_per_file``, a single page that may span lines.
    Unparseable pages and hits without a document are dropped.
    """
    hit_type = hit_schema(case_document_schema(movement_schema))
    schema = f"hits struct<hits: array<{hit_type}>>, {CORRUPT_RECORD_COLUMN} string, tribunal string"
    pages = (
        spark.read.schema(schema)
        .options(**STRICT_JSON_OPTIONS, multiLine=page_per_file)
        .json(root)
    )

    # On a schema mismatch, one malformed element can null a whole array, so the page's hits are
    # also extracted as raw JSON, from which any missing values are reparsed.
    parsed_and_raw_hits = F.arrays_zip(
        F.coalesce("hits.hits", F.array()).alias("hit"),
        F.coalesce(
            extract_array_elements(CORRUPT_RECORD_COLUMN, HITS_PATH), F.array()
        ).alias("text"),
    )
    hits = pages.select("tribunal", F.inline(parsed_and_raw_hits))
    hits = compute_once(hits, "hit", F.coalesce("hit", F.from_json("text", hit_type)))
    document = F.col("hit._source")
    for name, repaired_array in repair_array_fields(
        "hit._source", "text", "text", movement_schema, "_source"
    ).items():
        document = document.withField(name, repaired_array)
    return hits.filter("hit._source IS NOT NULL").select(
        F.upper("tribunal").alias("tribunal_origem"),
        document.alias("document"),
        sort_millis("hit.sort").alias("sort_ms"),
    )


def build_page_file_inventory(
    spark: SparkSession, root: str, page_per_file: bool = False
) -> DataFrame:
    """List the documents in a landing area with their identifiers, class and movement count."""
    return read_page_files(spark, root, PLACEHOLDER_STRUCT, page_per_file).selectExpr(
        "tribunal_origem",
        "document.id AS doc_id",
        "document.numeroProcesso AS numero_processo",
        "document.classe.codigo AS classe_codigo",
        "coalesce(array_size(document.movimentos), 0) AS qtd_movimentos",
        "sort_ms",
    )


def list_page_files(spark: SparkSession, root: str) -> DataFrame:
    """List the URI of each ``file`` in a landing area without reading it. Empty and hidden files are skipped."""
    return (
        spark.read.format("binaryFile")
        .load(root)
        .selectExpr("_metadata.file_path AS file")
    )


def read_page_bodies(
    spark: SparkSession, root: str, files: Sequence[str], page_per_file: bool = False
) -> DataFrame:
    """Read the ``tribunal`` and raw ``body`` of every page in ``files``, given as URIs from :func:`list_page_files`."""
    reader = spark.read.schema("body string, tribunal string").option("basePath", root)
    return reader.text(
        [escape_glob_path(file) for file in files], wholetext=page_per_file
    )
