"""Archive web pages with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.warc.source import read_warc, write_warc
from caseflow.operators.joins import LookupTable, splittable_join
from caseflow.storage.workspace import scratch, stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    location: str,
    crawl_name: str = "pages",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response and its duplicates as revisit records. Record ids combine ``crawl_name`` and the page id.

    Null HTML is treated as empty, and a null URL is omitted. A page with a null id is always a response, and
    duplicate rows produce duplicate records. Other columns are ignored; empty input creates an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    with scratch(pages.sparkSession) as materialize_temp:
        eligible_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
        page_hashes = materialize_temp(
            eligible_pages.select("page_id", "content").distinct()
        )
        canonical_ids = page_hashes.groupBy("content").agg(
            F.max("page_id").alias("original")
        )
        duplicates = splittable_join(page_hashes, canonical_ids, ["content"]).filter(
            "page_id < original"
        )
        canonical_lookup = LookupTable(duplicates, ["page_id", "content"])

    def build_record_id(id_column: str) -> Column:
        return F.concat(F.lit(f"<urn:x-crawl:{crawl_name}:"), id_column, F.lit(">"))

    is_revisit = F.col("original").isNotNull()
    records = canonical_lookup.join_to(pages, spread_by=["url"]).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        build_record_id("original").alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_HTTP_HEADERS), F.length("payload")).alias("http_headers"),
        "payload",
    )
    write_warc(records, location)


def read_pages(
    spark: SparkSession, location: str, **payload_exprs: Column
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``payload_digest`` and ``refers_to``.

    Expects the output of :func:`archive_pages`. ``payload_exprs`` defines extra columns derived from ``payload``.
    They are computed once per response and joined to its revisits, which get nulls if the response is missing.
    """
    headers = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    derived = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = read_warc(
        spark,
        location,
        [*headers, "payload"] if derived else headers,
        "record_type = 'response'",
    )
    responses = stage(responses.select(*headers, *derived))
    revisits = stage(read_warc(spark, location, headers, "record_type = 'revisit'"))

    keys = ["refers_to", "payload_digest"]
    lookup = (
        responses.withColumn("refers_to", F.col("record_id"))
        .select(*keys, *payload_exprs)
        .dropDuplicates(keys)
    )
    return responses.unionByName(
        splittable_join(revisits, lookup, keys, "left")
    ).select(
        _parse_page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        "payload_digest",
        _parse_page_id("refers_to").alias("refers_to"),
        *payload_exprs,
    )


def _parse_page_id(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"^<urn:x-crawl:.*:(-?\d+)>$", 1).try_cast(
        "long"
    )
