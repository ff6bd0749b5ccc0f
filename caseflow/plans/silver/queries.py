"""Entry points for the silver-layer jobs, which run on a directory of input tables.

Jobs that write tables put them under ``location``, by default a new directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.silver import (
    build,
    cases,
    classification,
    documents,
    movements,
    rule_audit,
    tables,
)
from caseflow.plans.silver.incremental import CaseStore, split_into_quarterly_batches
from caseflow.sources.inputs import read_input
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import create_unique_path


def silver_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build every silver table from the raw captures and return the run's QA row counts."""
    captures = read_input(spark, data_dir, "case_captures")
    baselines = read_input(spark, data_dir, "qa_baselines")
    return build.build_silver(Warehouse(spark, location), captures, baselines).drop(
        "executado_em"
    )


def case_upsert_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the case table by upserting the captures in quarterly batches.

    Given the ``location`` of an interrupted run over the same input, only the missing quarters are merged.
    """
    store = CaseStore(spark, location or create_unique_path(spark, "cases"))
    for batch_name, captures in split_into_quarterly_batches(
        read_input(spark, data_dir, "case_captures")
    ):
        store.merge(captures, batch_name)
    store.compact()
    return store.cases()


def payload_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write invalid captures to the quarantine table and return them, so that none is silently dropped."""
    validated = documents.validate_captures(
        read_input(spark, data_dir, "case_captures")
    )
    return Warehouse(spark, location).overwrite(
        tables.QUARANTINE, documents.filter_invalid_captures(validated)
    )


def parse_case_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid capture into typed columns; a field of the wrong type becomes null."""
    return documents.parse_documents(read_input(spark, data_dir, "case_captures"))


def filing_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw filing date string with its parsed date, to identify unsupported formats."""
    return documents.profile_filing_dates(read_input(spark, data_dir, "case_captures"))


def capture_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter captures to the research scope: insolvency subjects, filed since 1995."""
    return documents.filter_captures_in_scope(
        read_input(spark, data_dir, "case_captures")
    )


def latest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the latest capture of each case and count the captures it supersedes."""
    return cases.build_latest_capture_report(
        read_input(spark, data_dir, "case_captures")
    )


def recapture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by keeping only the latest capture of each case."""
    return cases.recapture_audit(read_input(spark, data_dir, "case_captures"))


def silver_cases(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the typed case table and return it without its array columns."""
    current_cases = cases.build_current_cases(
        read_input(spark, data_dir, "case_captures")
    )
    return build.write_cases(Warehouse(spark, location), current_cases).select(
        *tables.FLAT_CASE_COLUMNS
    )


def document_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each case's latest document into one row per movement; a case without movements keeps one row."""
    movement_log = movements.explode_movements(
        cases.build_current_cases(read_input(spark, data_dir, "case_captures"))
    )
    return movement_log.withColumn(
        "complementos_txt", movements.complement_text()
    ).drop("complementos")


def unit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per name and municipality variant of each court unit, before the variants are merged."""
    return cases.unit_name_variants(read_input(spark, data_dir, "court_cases"))


def case_subject_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between cases and their subjects."""
    return cases.case_subject_bridge(read_input(spark, data_dir, "court_cases"))


def subject_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject dimension, with a case count per subject."""
    return cases.subject_catalog(case_subject_bridge(spark, data_dir))


def movement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movement fact table: parse dates, flatten complements and deduplicate."""
    return movements.movement_fact(read_input(spark, data_dir, "case_movements"))


def movement_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the movement log per court, to assess how reliable its durations are."""
    movement_log = read_input(spark, data_dir, "case_movements")
    return movements.profile_movement_quality(
        movement_log, read_input(spark, data_dir, "court_cases")
    )


def movement_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants of each movement code, to check that a code means what the rules assume."""
    return movements.collect_code_names(read_input(spark, data_dir, "case_movements"))


def movement_code_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements per code and name variant, to distinguish common variants from outliers."""
    return movements.count_code_name_variants(
        read_input(spark, data_dir, "case_movements")
    )


def classify_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct movement with its legal event category, if any, under the standard rules."""
    return classification.classify(movement_fact(spark, data_dir))


def apply_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label movements using the analyst-defined rule table, so that rules can be tested without code changes."""
    cleaned = movements.clean_movements(read_input(spark, data_dir, "case_movements"))
    return classification.apply_rule_table(
        cleaned, read_input(spark, data_dir, "marking_rules")
    )


def dated_milestones(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the legal events dated precisely enough to compute durations in days."""
    return Warehouse(spark, location).overwrite(
        tables.MILESTONES, _build_milestones(spark, data_dir)
    )


def milestone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count milestones per rule; rules that produce none are absent from the result."""
    return rule_audit.compute_milestone_coverage(_build_milestones(spark, data_dir))


def rule_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements that also match a lower-priority rule, to show the effect of rule order."""
    movement_log = read_input(spark, data_dir, "case_movements")
    return rule_audit.count_rule_overlaps(
        classification.find_event_candidates(movement_log), movement_log
    )


def rule_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard and revised rules, to assess the impact before switching."""
    return rule_audit.compute_revision_impact(movement_fact(spark, data_dir))


def approval_term_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile movement names that mention approvals or plans, to find those that the approval rule misses."""
    return rule_audit.profile_approval_terms(movement_fact(spark, data_dir))


def _build_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    # Few movements are milestones, so classifying before deduplicating avoids most of the shuffle.
    movement_log = read_input(spark, data_dir, "case_movements")
    events = classification.find_events(movement_log)
    return movements.deduplicate_movements(
        classification.dated_milestones(events).drop("ultima_regra", "qtd_regras"),
        movement_log,
    )
