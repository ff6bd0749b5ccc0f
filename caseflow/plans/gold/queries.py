"""Entry points for the gold layer jobs, each of which runs on a directory of input tables.

Jobs that write tables store them under ``location``, which defaults to a new directory in the shared workspace.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import in_utc_date_range
from caseflow.operators.frames import literal_frame
from caseflow.plans.gold import (
    build,
    dimensions,
    incidents,
    lifecycle,
    mart,
    milestones,
    quality,
    tables,
)
from caseflow.plans.gold.history import MartHistory
from caseflow.plans.gold.incremental import INITIAL_BATCH, MartStore, with_change_flag
from caseflow.plans.gold.inputs import read_cases_and_events
from caseflow.plans.gold.unit_identity import cluster_units
from caseflow.plans.silver.classification import (
    dated_milestones,
    find_events,
    find_milestone_events,
)
from caseflow.plans.silver.movements import clean_movements
from caseflow.sources.inputs import input_path, read_input
from caseflow.sources.schemas import INPUT_TABLES
from caseflow.storage.catalog import apply_comments
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import create_unique_path

REFRESH_DAYS = (date(2026, 1, 1), date(2026, 6, 1))
LOAD_DAYS = (date(2026, 4, 1), date(2026, 7, 1))


def gold_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the entire gold layer and return the size of each stored table."""
    return _build_warehouse(spark, data_dir, location).sizes(tables.ALL)


def data_dictionary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the data dictionary. The gold layer is built only if a table is missing."""
    warehouse = Warehouse(spark, location)
    if all(map(warehouse.is_stored, tables.DOCUMENTED)):
        return build.write_data_dictionary(warehouse)
    return _build_warehouse(spark, data_dir, warehouse.root).read(tables.DICTIONARY)


def gold_load_gates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the star schema and the mart, and return their quality gate metrics. Raise if a gate fails."""
    warehouse = Warehouse(spark, location)
    metrics = build.load_star_schema(
        warehouse, *read_cases_and_events(spark, data_dir), datetime.now(UTC)
    )
    schema = ", ".join([*(f"{name} bigint" for name in metrics), "passed boolean"])
    return literal_frame(spark, [(*metrics.values(), True)], schema)


def baseline_regression(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare the mart's key metrics with their baselines, then write and return the result."""
    core_mart = mart.build_core_mart(*read_cases_and_events(spark, data_dir))
    comparison = quality.baseline_regression(
        core_mart, read_input(spark, data_dir, "qa_baselines")
    )
    stored = quality.write_baseline_comparison(
        Warehouse(spark, location), comparison, datetime.now(UTC)
    )
    return stored.drop("executado_em")


def mart_refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    refresh_days: Sequence[date] = REFRESH_DAYS,
) -> DataFrame:
    """Write the mart as of the first refresh date, apply later batches incrementally, and flag changed rows.

    Given the ``location`` of an interrupted run over the same input, only the missing batches are ingested.
    """
    movements = read_input(spark, data_dir, "case_movements")

    def get_batch_events(start: date | None, end: date | None) -> DataFrame:
        return find_milestone_events(
            movements.filter(in_utc_date_range("ingestion_timestamp", start, end))
        )

    store = MartStore(spark, location or create_unique_path(spark, "mart"))
    store.build(
        read_input(spark, data_dir, "court_cases"),
        get_batch_events(None, refresh_days[0]),
    )
    for start, end in pairwise([*refresh_days, None]):
        store.take_in(get_batch_events(start, end), f"since-{start}")
    store.compact()
    return with_change_flag(store.read(), store.read(after=INITIAL_BATCH))


def versioned_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    load_days: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Ingest the captures into the mart one load at a time, and return the version history of every case.

    Each date in ``load_days`` starts a new load, and the last load also includes captures with a null
    ingestion timestamp. Given the ``location`` of an interrupted run over the same input, only the missing
    loads are ingested.
    """
    captures = read_input(spark, data_dir, "case_captures")
    history = MartHistory(spark, location or create_unique_path(spark, "mart-history"))
    for load_id, (start, end) in enumerate(pairwise([None, *load_days, None]), 1):
        undated_in_last_load = F.isnull("ingestion_timestamp") & F.lit(end is None)
        history.take_in(
            captures.filter(
                in_utc_date_range("ingestion_timestamp", start, end)
                | undated_in_last_load
            ),
            load_id,
        )
    history.compact()
    return history.versions()


def apply_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the case and movement tables in the catalog and apply the pending column comments."""
    warehouse = Warehouse(spark)
    table_names = ("court_cases", "case_movements")
    for table in table_names:
        warehouse.register(table, INPUT_TABLES[table], input_path(data_dir, table))
    return apply_comments(
        warehouse, table_names, read_input(spark, data_dir, "column_notes")
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from 1995 to 2027, with its date parts and filing count."""
    return dimensions.count_filings_per_day(read_input(spark, data_dir, "court_cases"))


def class_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each distinct pair of class code and name in the cases."""
    return dimensions.class_dimension(read_input(spark, data_dir, "court_cases"))


def court_unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per court unit, with its most frequent name and a specialisation flag."""
    return dimensions.build_unit_dimension(read_input(spark, data_dir, "court_cases"))


def case_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case a surrogate key and foreign keys to its class, unit and filing date."""
    return tables.CASES.conform(
        dimensions.build_dimensions(read_input(spark, data_dir, "court_cases")).cases
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases with a missing or ambiguous dimension key, per court."""
    return dimensions.audit_dimension_keys(read_input(spark, data_dir, "court_cases"))


def unit_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the codes that refer to the same court unit, so that its history isn't split."""
    return cluster_units(read_input(spark, data_dir, "court_cases"))


def first_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest date of each event category per case."""
    events = find_events(read_input(spark, data_dir, "case_movements"))
    return milestones.get_first_milestone_dates(dated_milestones(events))


def first_order_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routine order used as a proxy for an unrecorded grant."""
    cleaned_movements = clean_movements(read_input(spark, data_dir, "case_movements"))
    return milestones.first_order_in_window(
        read_input(spark, data_dir, "court_cases"), cleaned_movements
    )


def first_discharge_after_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each case's first final discharge on or after its filing date."""
    cleaned_movements = clean_movements(read_input(spark, data_dir, "case_movements"))
    return milestones.find_first_discharge_after_filing(
        read_input(spark, data_dir, "court_cases"), cleaned_movements
    )


def grant_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which processing was granted for each case, and the source of that date."""
    return _build_timeline(spark, data_dir).select(
        "numero_processo", *lifecycle.GRANT_COLUMNS
    )


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the outcome and end date of each case."""
    return _build_timeline(spark, data_dir).select(
        "numero_processo", *lifecycle.OUTCOME_COLUMNS
    )


def lifecycle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the central fact table with keys, milestones, indicators and durations."""
    _, fact = build.build_star_schema(*read_cases_and_events(spark, data_dir))
    return tables.LIFECYCLE.conform(fact, without=tables.LOAD_TIME)


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated claims and objections with the join key to their main case."""
    fact = incidents.incident_fact(read_input(spark, data_dir, "court_cases"))
    return tables.INCIDENTS.conform(fact, without=tables.LOAD_TIME)


def incident_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims, objections and recoveries that share each case's link key."""
    return incidents.count_linked_cases(read_input(spark, data_dir, "court_cases"))


def case_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the case mart: one row per case with every column the research questions need."""
    return tables.MART.conform(mart.case_mart(*read_cases_and_events(spark, data_dir)))


def _build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    cases, events = read_cases_and_events(spark, data_dir)
    return lifecycle.build_case_timeline(
        cases.select("numero_processo", "data_ajuizamento"), events
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, location)
    build.build_gold(
        warehouse,
        *read_cases_and_events(spark, data_dir),
        read_input(spark, data_dir, "qa_baselines"),
    )
    return warehouse
