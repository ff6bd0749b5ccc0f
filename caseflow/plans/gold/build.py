"""Rebuild the gold layer and enforce its quality gates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.concurrency import run_concurrently
from caseflow.plans.gold import quality, tables
from caseflow.plans.gold.dimensions import (
    Dimensions,
    build_dimensions,
    build_calendar_dimension,
)
from caseflow.plans.gold.incidents import incident_fact, with_linked_counts
from caseflow.plans.gold.lifecycle import lifecycle_fact
from caseflow.plans.gold.mart import to_mart_columns
from caseflow.plans.gold.milestones import get_distinct_milestone_candidates
from caseflow.storage.catalog import list_catalog_columns
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import materialize, scratch


def build_gold(
    warehouse: Warehouse, cases: DataFrame, classified: DataFrame, baselines: DataFrame
) -> None:
    """Overwrite the star schema and the mart, then the baseline comparison, then the data dictionary."""
    run_time = datetime.now(UTC)
    load_star_schema(warehouse, cases, classified, run_time)
    comparison = quality.baseline_regression(warehouse.read(tables.MART), baselines)
    quality.write_baseline_comparison(warehouse, comparison, run_time)
    write_data_dictionary(warehouse)


def write_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Overwrite the data dictionary with the other tables' catalog metadata. Returns the stored table."""
    for spec in tables.DOCUMENTED:
        warehouse.declare(spec)
    return warehouse.overwrite(
        tables.DICTIONARY,
        list_catalog_columns(warehouse, [spec.name for spec in tables.DOCUMENTED]),
    )


def load_star_schema(
    warehouse: Warehouse, cases: DataFrame, classified: DataFrame, run_time: datetime
) -> dict[str, int]:
    """Overwrite the dimensions, both fact tables and the mart. Returns the quality gate metrics.

    The lifecycle fact is staged and validated before any table is written, so a failed validation
    preserves the existing fact and the dimensions it references. The movements are read once.
    """
    dimensions, fact = build_star_schema(cases, classified)
    with scratch(warehouse.spark) as stage:
        staged_fact = stage(fact)
        return quality.check_lifecycle(staged_fact) | _write_star_schema(
            warehouse, cases, dimensions, staged_fact, run_time
        )


def build_star_schema(
    cases: DataFrame, classified: DataFrame
) -> tuple[Dimensions, DataFrame]:
    """Build the dimensions and the lifecycle fact. Surrogate keys and milestone candidates are computed concurrently."""
    dimensions, candidates = run_concurrently(
        cases.sparkSession,
        [
            lambda: build_dimensions(cases),
            lambda: materialize(get_distinct_milestone_candidates(classified)),
        ],
    )
    return dimensions, lifecycle_fact(dimensions.cases, candidates)


def _write_star_schema(
    warehouse: Warehouse,
    cases: DataFrame,
    dimensions: Dimensions,
    staged_fact: DataFrame,
    run_time: datetime,
) -> dict[str, int]:
    def with_load_time(df: DataFrame) -> DataFrame:
        return df.withColumn(tables.LOAD_TIME, F.lit(run_time))

    mart = with_linked_counts(to_mart_columns(staged_fact), cases)
    incident_metrics, mart_metrics, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: quality.check_incidents(
                warehouse.overwrite(
                    tables.INCIDENTS, with_load_time(incident_fact(cases))
                )
            ),
            lambda: quality.check_mart(warehouse.overwrite(tables.MART, mart)),
            lambda: warehouse.overwrite(tables.LIFECYCLE, with_load_time(staged_fact)),
            lambda: warehouse.overwrite(tables.CASES, dimensions.cases),
            lambda: warehouse.overwrite(tables.UNITS, dimensions.units),
            lambda: warehouse.overwrite(tables.CLASSES, dimensions.classes),
            lambda: warehouse.overwrite(
                tables.CALENDAR, build_calendar_dimension(warehouse.spark)
            ),
        ],
    )
    return incident_metrics | mart_metrics
