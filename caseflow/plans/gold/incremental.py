"""Incrementally update the mart from new movements, without rereading earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.gold import tables
from caseflow.plans.gold.incidents import INCIDENT_COUNTS
from caseflow.plans.gold.lifecycle import derive_lifecycle_columns
from caseflow.plans.gold.mart import case_mart, to_mart_columns
from caseflow.plans.gold.milestones import (
    MILESTONES,
    get_distinct_milestone_candidates,
    with_milestones,
)
from caseflow.storage.batches import KeyedTable
from caseflow.storage.workspace import materialize

INITIAL_BATCH = "first-build"

# Mart columns that don't depend on movements.
_FIXED_COLUMNS = (
    "numero_processo",
    "classe_codigo",
    "classe_nome",
    "data_ajuizamento",
    "eh_especializada",
    *INCIDENT_COUNTS,
)


class MartStore:
    """A persisted mart that stores each case's raw milestone dates alongside its mart columns.

    Milestones are minimum dates, so a batch's values can be merged with the stored ones and the dependent
    columns recomputed. This includes clearing a closing date when an earlier, invalid one arrives.
    """

    def __init__(self, spark: SparkSession, location: str):
        columns = tables.MART.columns | dict.fromkeys(MILESTONES, "date")
        self._table = KeyedTable(spark, location, columns, "numero_processo")

    def build(self, cases: DataFrame, classified: DataFrame) -> None:
        """Run the initial full load of the mart, unless it has already been applied."""
        if not self._table.has(INITIAL_BATCH):
            self._table.upsert(case_mart(cases, classified), INITIAL_BATCH)

    def take_in(self, classified: DataFrame, batch_id: str) -> None:
        """Recompute and upsert the stored cases that have milestone candidates in a batch of classified movements."""
        if self._table.has(batch_id):
            return
        candidates = materialize(get_distinct_milestone_candidates(classified))
        affected = self._table.fetch(candidates).select(*_FIXED_COLUMNS, *MILESTONES)
        self._table.upsert(
            to_mart_columns(
                derive_lifecycle_columns(with_milestones(affected, candidates))
            ),
            batch_id,
        )

    def compact(self) -> None:
        """Compact the accumulated batches into one."""
        self._table.compact()

    def read(self, after: str | None = None) -> DataFrame:
        """Return the current mart, or its snapshot as of the batch named by ``after``."""
        return self._table.read(after).select(*tables.MART.columns)


def with_change_flag(mart: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Add ``changed``, which is true if any column of a case differs from ``previous_mart``."""
    mart_row = F.struct(*mart.columns)
    previous = previous_mart.select("numero_processo", mart_row.alias("before"))
    return mart.join(previous, "numero_processo", "left").select(
        *mart.columns, (~mart_row.eqNullSafe(F.col("before"))).alias("changed")
    )
