"""Entry points that train and score each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.models import movement_codes, outcomes, plan_approvals
from caseflow.plans.gold.inputs import read_cases_and_events
from caseflow.plans.silver.movements import clean_movements
from caseflow.sources.inputs import read_input


def conversion_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recovery case's bankruptcy risk from its first six months, as an early warning."""
    movements = clean_movements(read_input(spark, data_dir, "case_movements"))
    return outcomes.predict_conversion_risk(
        read_input(spark, data_dir, "court_cases"), movements
    )


def case_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each case's duration in days from the information available at filing."""
    return outcomes.predict_case_duration(*read_cases_and_events(spark, data_dir))


def missing_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a code for each movement text that appears without one."""
    return movement_codes.predict_missing_codes(
        read_input(spark, data_dir, "case_movements")
    )


def hidden_plan_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which recovery cases had an unrecorded plan approval, and when."""
    movements = clean_movements(read_input(spark, data_dir, "case_movements"))
    return plan_approvals.infer_approvals(
        read_input(spark, data_dir, "court_cases"), movements
    )
