"""Incrementally load captures into the mart, keeping SCD Type 2 history for each case.

Reports can then be reproduced from the mart as of any earlier load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.case_number import LINK_KEY, with_link_key
from caseflow.functions.stats import count_where
from caseflow.operators.frames import aggregate_by
from caseflow.operators.joins import LookupTable, semi_join
from caseflow.plans.gold import tables
from caseflow.plans.gold.dimensions import UNIT_KEY, get_court_units
from caseflow.plans.gold.incidents import INCIDENT_COUNTS
from caseflow.plans.gold.mart import build_core_mart
from caseflow.plans.silver.classification import find_milestone_events
from caseflow.plans.silver.incremental import CaseStore
from caseflow.plans.silver.movements import explode_movements
from caseflow.storage.batches import KeyedTable
from caseflow.storage.workspace import materialize

_KEY = "numero_processo"
_VALIDITY_COLUMNS = {"carga_inicio": "int", "carga_fim": "int"}

# Stored with each version so a load can look up a unit's cases and a reassigned case's previous unit.
_UNIT_COLUMNS = {"orgao_julgador_codigo": "int", "tribunal_origem": "string"}
_STATE_COLUMNS = (*tables.MART.columns, *_UNIT_COLUMNS)

# Maps each mart column that depends on other cases to the lookup struct holding its new value.
_SHARED_COLUMN_SOURCES = {"eh_especializada": "unit"} | dict.fromkeys(
    INCIDENT_COUNTS, "links"
)


class MartHistory:
    """Stores the current cases with their movements, the quarantine, and all mart versions in one directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = CaseStore(spark, location, with_movements=True)
        columns = tables.MART.columns | _UNIT_COLUMNS | _VALIDITY_COLUMNS
        self._versions = KeyedTable(
            spark, f"{location}/mart", columns, _KEY, "carga_inicio"
        )

    def take_in(self, captures: DataFrame, load_id: int) -> None:
        """Merge a load and create a new version of each case whose mart row changed.

        Versions are opened and closed atomically, so a failed load leaves the mart unchanged.
        Retrying completes a failed load; an already applied load is skipped. Load ids must increase.
        """
        batch_id = str(load_id)
        applied_batches = self._versions.applied()
        if batch_id in applied_batches:
            return
        if incomplete_batches := set(self.store.batches()) - {
            *applied_batches,
            batch_id,
        }:
            raise ValueError(
                f"load {incomplete_batches.pop()} was interrupted and must be completed first"
            )
        if applied_batches and load_id < int(applied_batches[-1]):
            raise ValueError(f"load {load_id} can't follow load {applied_batches[-1]}")

        self.store.merge(captures, batch_id)
        updates = materialize(self._affected_rows(self.store.changed_by(batch_id)))
        self._versions.upsert(
            _build_scd2_versions(updates, self._open_versions(updates), load_id),
            batch_id,
        )

    def versions(self) -> DataFrame:
        """Return all versions with their start and exclusive end load ids. The end is null for current versions."""
        return self._versions.read().select(*tables.MART.columns, *_VALIDITY_COLUMNS)

    def mart(self, after_load: int | None = None) -> DataFrame:
        """Return the current mart, or its snapshot as of load ``after_load``."""
        as_of_filter = (
            f"carga_inicio <= {after_load} AND (carga_fim <= {after_load}) IS NOT TRUE"
        )
        return (
            self.versions()
            .filter("carga_fim IS NULL" if after_load is None else as_of_filter)
            .drop(*_VALIDITY_COLUMNS)
        )

    def compact(self) -> None:
        """Compact the accumulated loads into one set of files, preserving all versions."""
        self.store.compact()
        self._versions.compact()

    def _open_versions(self, cases: DataFrame) -> DataFrame:
        return self._versions.fetch(cases.select(_KEY)).filter("carga_fim IS NULL")

    def _affected_rows(self, changed: DataFrame) -> DataFrame:
        """Recompute the changed cases, and any others whose unit type or incident counts change as a result."""
        cases = self.store.cases()
        affected_units = changed.select(*UNIT_KEY).union(
            self._open_versions(changed).select(*UNIT_KEY)
        )
        units = get_court_units(semi_join(cases, affected_units)).selectExpr(
            *UNIT_KEY, "struct(eh_especializada) AS unit"
        )
        counts = F.struct(
            *(
                count_where(condition).alias(name)
                for name, condition in INCIDENT_COUNTS.items()
            )
        )
        linked = semi_join(
            with_link_key(cases), with_link_key(changed).select(*LINK_KEY)
        )
        lookups = LookupTable(units, UNIT_KEY), LookupTable(
            aggregate_by(linked, *LINK_KEY, links=counts), LINK_KEY
        )

        def refresh_shared_columns(df: DataFrame) -> DataFrame:
            df = with_link_key(df)
            for lookup in lookups:
                df = lookup.join_to(df, spread_by=[_KEY])
            exprs = {
                name: f"nvl2({source}, {source}.{name}, {name})"
                for name, source in _SHARED_COLUMN_SOURCES.items()
            }
            return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

        stored = (
            self._versions.read()
            .filter("carga_fim IS NULL")
            .withColumn("before", F.struct(*_SHARED_COLUMN_SOURCES))
        )
        stale = (
            refresh_shared_columns(stored)
            .filter(F.struct(*_SHARED_COLUMN_SOURCES) != F.col("before"))
            .join(changed, _KEY, "left_anti")
        )
        rebuilt = build_core_mart(
            changed,
            find_milestone_events(explode_movements(changed)),
            keep=["classe_nome", *UNIT_KEY],
        )
        return refresh_shared_columns(
            rebuilt.unionByName(self._open_versions(stale), allowMissingColumns=True)
        ).select(*_STATE_COLUMNS)


def _build_scd2_versions(
    updates: DataFrame, open_versions: DataFrame, load_id: int
) -> DataFrame:
    """Return the current version of each updated case, plus its closed previous version if the mart row changed."""
    mart_row = F.struct(*tables.MART.columns)
    previous = open_versions.select(
        _KEY, F.struct("*").alias("before"), mart_row.alias("mart_before")
    )
    compared = updates.join(previous, _KEY, "left").withColumn(
        "same", mart_row.eqNullSafe(F.col("mart_before"))
    )
    current = compared.selectExpr(
        *_STATE_COLUMNS, f"if(same, before.carga_inicio, {load_id}) AS carga_inicio"
    )
    closed = (
        compared.filter("before IS NOT NULL AND NOT same")
        .select("before.*")
        .withColumn("carga_fim", F.lit(load_id))
    )
    return current.unionByName(closed, allowMissingColumns=True)
