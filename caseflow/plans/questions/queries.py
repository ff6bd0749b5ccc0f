"""Entry points for running the research questions against a directory of input tables.

Each query builds only the part of the mart that it needs. Once a mart is stored,
:func:`caseflow.plans.questions.report.run_question` queries it without rereading the input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.gold import tables
from caseflow.plans.gold.dimensions import UNIT_KEY, with_unit_type
from caseflow.plans.gold.incidents import with_linked_counts
from caseflow.plans.gold.inputs import read_cases_and_events
from caseflow.plans.gold.lifecycle import build_case_timeline
from caseflow.plans.gold.mart import case_mart, build_core_mart
from caseflow.plans.questions import (
    appeals,
    bankruptcies,
    grants,
    incidents,
    out_of_court,
    profiles,
    protection,
    relief,
    report,
    units,
)
from caseflow.plans.silver.cases import with_legal_regime
from caseflow.plans.silver.movements import clean_movements
from caseflow.sources.inputs import read_input
from caseflow.storage.warehouse import Warehouse


def question_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the mart, publish the nineteen result tables, and return all their metrics."""
    warehouse = Warehouse(spark, location)
    warehouse.overwrite(tables.MART, case_mart(*read_cases_and_events(spark, data_dir)))
    return report.publish_answers(warehouse)


def ask_stored_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run every question against the stored mart and return all metrics with their published row positions.

    The input tables are read only if no mart is stored at ``location`` yet.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.is_stored(tables.MART):
        warehouse.overwrite(
            tables.MART, case_mart(*read_cases_and_events(spark, data_dir))
        )
    return report.run_all_questions(warehouse)


def grant_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days from the filing of a recovery to its processing grant."""
    return grants.grant_duration(_build_mart(spark, data_dir))


def grant_window_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clustering of grants at the routine-order window bounds, which would bias time to grant."""
    return grants.window_edges(_build_mart(spark, data_dir))


def grant_coverage_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grant coverage per court, separating recorded grants from routine-order proxies."""
    return grants.compute_coverage_by_court(
        _build_mart(spark, data_dir, "tribunal_origem")
    )


def proxy_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of grant coverage and time to grant to the routine-order window bounds."""
    return grants.compute_window_sensitivity(*read_cases_and_events(spark, data_dir))


def stay_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed stay durations with the statutory 180 days."""
    return protection.stay_duration(_build_mart(spark, data_dir))


def stay_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the upper bound on stay duration implied by the case end date."""
    return protection.stay_upper_bound(_build_mart(spark, data_dir))


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve of stay duration, censoring stays with no recorded end date."""
    return protection.compute_stay_survival(_build_mart_with_unit_type(spark, data_dir))


def bankruptcy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bankruptcies with a measurable duration."""
    return bankruptcies.coverage(_build_mart(spark, data_dir))


def bankruptcy_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bankruptcy durations under the current and former laws."""
    return bankruptcies.duration_by_regime(_build_mart(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery-to-bankruptcy conversion rates and time to conversion."""
    return bankruptcies.conversion_rates(_build_mart(spark, data_dir))


def conversion_incidence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative incidence of bankruptcy over time, censoring open cases."""
    return bankruptcies.compute_conversion_curve(_build_mart(spark, data_dir))


def unit_type_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery durations between specialised and general court units."""
    return units.type_contrast(_build_mart_with_unit_type(spark, data_dir))


def unit_type_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a recovery in a specialised unit is faster than one in a general unit."""
    return units.effect_size(_build_mart_with_unit_type(spark, data_dir))


def unit_type_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the statistical significance of the difference between the two unit types."""
    return units.compute_significance(_build_mart_with_unit_type(spark, data_dir))


def effect_size_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size of specialised versus general units, stratified by court."""
    return units.compute_effect_size_by_court(
        _build_mart_with_unit_type(spark, data_dir)
    )


def duration_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recovery duration by outcome."""
    return units.duration_by_outcome(_build_mart(spark, data_dir))


def unit_backlog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case backlog by court unit and year."""
    return units.compute_backlog_by_year(_build_mart(spark, data_dir, *UNIT_KEY))


def dormant_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open cases with no recent movements, per court."""
    return units.compute_dormancy(
        _build_mart(spark, data_dir, "tribunal_origem"),
        _read_cleaned_movements(spark, data_dir),
    )


def out_of_court_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise out-of-court recoveries by status, including the median age of open cases."""
    return out_of_court.board(_build_mart(spark, data_dir))


def out_of_court_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duration and creditor objections for out-of-court recoveries by outcome."""
    return out_of_court.by_outcome(
        with_linked_counts(_build_mart(spark, data_dir), _cases(spark, data_dir))
    )


def out_of_court_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-court recoveries with a stay end date, as a consistency check on the mart."""
    return out_of_court.coherence(_build_mart(spark, data_dir))


def uncontested_plan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-court plan approval rate and the percentage of approved plans with no objections."""
    return out_of_court.compute_uncontested_plan_rate(
        with_linked_counts(_build_mart(spark, data_dir), _cases(spark, data_dir))
    )


def incident_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claims and objections per recovery, using two counting methods as a cross-check."""
    return incidents.incidence(_cases(spark, data_dir))


def incident_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare durations of recoveries with and without creditor claims or objections."""
    return incidents.contrast(_build_mart(spark, data_dir), _cases(spark, data_dir))


def incident_volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recovery durations binned by number of claims and objections."""
    return incidents.summarise_by_volume_band(
        _build_mart(spark, data_dir), _cases(spark, data_dir)
    )


def unit_incident_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts and recovery durations per court unit."""
    return incidents.compute_unit_workload(
        _build_mart(spark, data_dir, *UNIT_KEY), _cases(spark, data_dir)
    )


def relief_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recoveries with an urgent relief ruling and summarise time to the first ruling."""
    return relief.incidence(_build_mart(spark, data_dir))


def relief_case_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a standalone urgent relief case precedes a linked recovery."""
    return relief.case_precedence(_cases(spark, data_dir))


def relief_grant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grant rate among cases with an urgent relief ruling."""
    return relief.compute_grant_rate(
        _cases(spark, data_dir), _read_cleaned_movements(spark, data_dir)
    )


def appeal_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the appeal rate for recoveries with and without a grant."""
    return appeals.compute_appeal_rate(
        _build_mart(spark, data_dir), _cases(spark, data_dir)
    )


def appeal_window_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appeals attributed to a grant or a denial based on their timing."""
    return appeals.window_attribution(_build_mart(spark, data_dir))


def appeal_key_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the low appeal-to-recovery match rate by join key component (root or origin)."""
    return appeals.key_diagnostic(_cases(spark, data_dir))


def appeal_reversal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which appeals reverse the grant or denial of a recovery."""
    event_logs = (
        read_input(spark, data_dir, table)
        for table in ("case_movements", "appeal_rulings")
    )
    return appeals.compute_reversal_rate(_build_mart(spark, data_dir), *event_logs)


def filing_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up case and outcome counts by filing year, court and class."""
    cases, classified_events = read_cases_and_events(spark, data_dir)
    case_attributes = cases.select(
        "numero_processo", "tribunal_origem", "classe_codigo", "data_ajuizamento"
    )
    return profiles.compute_cohort_totals(
        build_case_timeline(case_attributes, classified_events)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each duration per case class using quantile sketches."""
    return profiles.compute_duration_percentiles(_build_mart(spark, data_dir))


def approx_movement_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days since filing per movement code. Codes with consistent timing can serve as milestone proxies."""
    return profiles.compute_movement_timing(
        _read_cleaned_movements(spark, data_dir), _cases(spark, data_dir)
    )


def approx_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cases per court, by year and overall."""
    return profiles.estimate_active_cases(_read_cleaned_movements(spark, data_dir))


def movement_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and duration of transitions between consecutive movement codes."""
    return profiles.compute_movement_transitions(
        _read_cleaned_movements(spark, data_dir)
    )


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_legal_regime(read_input(spark, data_dir, "court_cases"))


def _read_cleaned_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movements(read_input(spark, data_dir, "case_movements"))


def _build_mart(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return build_core_mart(*read_cases_and_events(spark, data_dir), keep)


def _build_mart_with_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_unit_type(
        _build_mart(spark, data_dir, *UNIT_KEY),
        read_input(spark, data_dir, "court_cases"),
    )
