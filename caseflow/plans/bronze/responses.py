"""Validate and deduplicate search responses, and extract their documents.

A response is *valid* (the ``good`` column) if its status is 200 and its body is a well-formed JSON object.
The *accepted* page for a run and page number is the valid response with the lowest id. A *hit* is an
element of ``hits.hits`` whose ``_source`` is an object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import split_by_keys
from caseflow.operators.json_objects import recover_object_array, with_json_object
from caseflow.operators.ranking import first_per_key
from caseflow.sources.page_files import HITS_PATH, envelope_schema, hit_schema
from caseflow.sources.schemas import PLACEHOLDER_STRUCT

PAGE_KEY = ("run_id", "page_no")

_HIT_METADATA_SCHEMA = hit_schema(PLACEHOLDER_STRUCT)
_RAW_HIT_SCHEMA = "struct<_source: string>"


def parse_response_metadata(responses: DataFrame) -> DataFrame:
    """Add ``tribunal_origem``, the ``good`` validity flag and ``outline`` (the hits without document fields)."""
    success_body = F.expr("CASE WHEN http_status = 200 THEN body END")
    parsed = with_json_object(
        responses, "envelope", success_body, envelope_schema(_HIT_METADATA_SCHEMA)
    )
    is_valid = F.isnotnull("envelope")
    hit_metadata = F.when(
        is_valid,
        recover_object_array(
            "envelope.hits.hits", "body", HITS_PATH, _HIT_METADATA_SCHEMA
        ),
    )
    new_columns = {
        "tribunal_origem": F.upper("tribunal"),
        "good": is_valid,
        "outline": hit_metadata,
    }
    return parsed.withColumns(new_columns).drop("envelope")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their parsed metadata, including duplicates."""
    return parse_response_metadata(responses.filter("http_status = 200")).filter("good")


def deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Return the first valid response per run and page, with metadata. Only duplicated pages' bodies are shuffled."""
    successful = responses.filter("http_status = 200")
    unique, duplicates = split_by_keys(
        successful,
        successful.groupBy(*PAGE_KEY).count().filter("count > 1").drop("count"),
    )
    return filter_valid_responses(unique).unionByName(
        first_per_key(filter_valid_responses(duplicates), PAGE_KEY, ["response_id"])
    )


def hit_count() -> Column:
    """Return the number of hits in a response. Requires the ``outline`` column."""
    return F.expr("coalesce(array_size(array_compact(outline._source)), 0)")


def is_end_of_run() -> Column:
    """Return whether a response is the empty page that ends a run. Requires the ``outline`` column."""
    return F.expr("coalesce(array_size(outline), 0) = 0")


def explode_hits(pages: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per hit, with its 1-based ``posicao`` and its ``raw_payload``."""
    parsed = F.from_json("body", envelope_schema(_RAW_HIT_SCHEMA))["hits"]["hits"]
    passthrough_columns = [
        column for column in pages.columns if column not in ("body", "outline")
    ]
    hits = F.arrays_zip(
        "outline",
        recover_object_array(parsed, "body", HITS_PATH, _RAW_HIT_SCHEMA).alias("text"),
    )
    return (
        pages.select(*passthrough_columns, F.posexplode(hits).alias("index", "hit"))
        .filter("hit.outline._source IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "index + 1 AS posicao",
            "hit.text._source AS raw_payload"
        )
    )


def with_document_ids(captures: DataFrame) -> DataFrame:
    """Add ``doc_id`` and ``numero_processo`` from the top level of ``raw_payload``."""
    parsed_ids = F.from_json("raw_payload", "id string, numeroProcesso string")
    return captures.withColumn("identity", parsed_ids).selectExpr(
        *captures.columns,
        "identity.id AS doc_id",
        "identity.numeroProcesso AS numero_processo"
    )
