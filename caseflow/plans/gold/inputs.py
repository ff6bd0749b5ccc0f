"""Read the two inputs of the gold layer from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.silver.classification import find_milestone_events
from caseflow.sources.inputs import read_input


def read_cases_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the typed cases and the classified movements relevant to their milestones."""
    movements = read_input(spark, data_dir, "case_movements")
    return read_input(spark, data_dir, "court_cases"), find_milestone_events(movements)
