"""Audit the collector's fetches and failures, and find where to resume incomplete runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where, total
from caseflow.plans.bronze.responses import (
    PAGE_KEY,
    is_end_of_run,
    hit_count,
    parse_response_metadata,
)
from caseflow.sources.page_files import sort_millis


def build_court_load_report(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Count runs, responses, failures, pages and documents per court, including courts never fetched."""
    pages = (
        _build_response_log(responses)
        .groupBy(*PAGE_KEY, "tribunal_origem")
        .agg(
            F.count("*").alias("responses"),
            count_where("NOT good").alias("failed_responses"),
            F.expr("min(CASE WHEN good THEN response_id END) AS first_good"),
            F.expr("min_by(hits, CASE WHEN good THEN response_id END) AS hits"),
            F.expr("min_by(ends_run, CASE WHEN good THEN response_id END) AS ends_run"),
        )
        .withColumn(
            "accepted",
            F.col("first_good")
            == F.min("first_good").over(Window.partitionBy(*PAGE_KEY)),
        )
    )
    runs = pages.groupBy("tribunal_origem", "run_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("failed_responses").alias("failed_responses"),
        count_where("accepted").alias("pages"),
        F.expr("sum(CASE WHEN accepted THEN hits END) AS documents"),
        (count_where("accepted AND ends_run") == 0).alias("unfinished"),
    )
    registered_courts = registry.selectExpr(
        "upper(tribunal) AS tribunal_origem", "true AS registered"
    )
    return (
        runs.unionByName(registered_courts, allowMissingColumns=True)
        .groupBy("tribunal_origem")
        .agg(
            F.expr("count(registered) > 0 AS registered"),
            F.count("run_id").alias("runs"),
            *(
                total(name).alias(name)
                for name in ("responses", "failed_responses", "pages", "documents")
            ),
            count_where("unfinished").alias("unfinished_runs"),
        )
    )


def find_resume_cursors(responses: DataFrame) -> DataFrame:
    """Return the first missing page and its cursor for each run that never reached its final empty page.

    Each response counts as an attempt for its own page and supplies the cursor for the next page.
    A ``min`` aggregation then finds the first gap, which avoids sorting the pages of a long run.
    """
    stacked = _build_response_log(responses).selectExpr(
        "*",
        "stack(3, page_no, 'own', page_no + 1, 'previous', 1, 'start') AS (slot, role)",
    )
    pages = stacked.groupBy("run_id", "slot").agg(
        count_where("role = 'own'").alias("attempts"),
        F.expr(
            "min_by(ends_run, CASE WHEN good AND role = 'own' THEN response_id END) AS ends_run"
        ),
        F.expr(
            "min_by(cursor, CASE WHEN good AND role = 'previous' AND slot > 1 THEN response_id END) AS cursor"
        ),
        F.expr("max(struct(response_id, tribunal_origem, http_status)) AS latest"),
    )
    runs = pages.groupBy("run_id").agg(
        count_where("ends_run").alias("endings"),
        F.expr(
            "min(CASE WHEN slot >= 1 AND ends_run IS NULL THEN struct(slot, attempts, cursor) END) AS gap"
        ),
        F.max("latest").alias("latest"),
    )
    return runs.filter("endings = 0").selectExpr(
        "run_id",
        "latest.tribunal_origem AS tribunal_origem",
        "gap.slot AS next_page",
        "gap.attempts AS attempts",
        "gap.cursor.millis AS cursor_ms",
        "gap.cursor.id AS cursor_id",
        "latest.http_status AS last_status",
    )


def _build_response_log(responses: DataFrame) -> DataFrame:
    """Return one metadata row per distinct response, dropping the bodies before any shuffle."""
    last_sort = "try_element_at(outline, -1).sort"
    cursor = F.struct(
        sort_millis(last_sort).alias("millis"),
        F.expr(f"CAST(get({last_sort}, 1) AS string) AS id"),
    )
    return (
        parse_response_metadata(responses)
        .select(
            "response_id",
            *PAGE_KEY,
            "tribunal_origem",
            "http_status",
            "good",
            hit_count().alias("hits"),
            is_end_of_run().alias("ends_run"),
            cursor.alias("cursor"),
        )
        .distinct()
    )
