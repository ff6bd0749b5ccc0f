"""Resumable end-to-end job that builds the mart from landed search responses."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.frames import literal_frame
from caseflow.plans.bronze import load
from caseflow.plans.bronze.quality import enforce_quality_gate, build_quality_report
from caseflow.plans.gold import tables as gold
from caseflow.plans.gold.build import build_gold
from caseflow.plans.silver import tables as silver
from caseflow.plans.silver.build import build_silver
from caseflow.sources.inputs import read_input
from caseflow.storage.files import CommitLog
from caseflow.storage.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


class LayerNotReadyError(RuntimeError):
    """Raised when a layer is requested before its upstream layers are complete."""


class Layer(NamedTuple):
    """A function that rebuilds a layer from the input directory and upstream layer, and the tables it writes."""

    run: Callable[[Warehouse, str], None]
    tables: Sequence[TableSpec]


def _run_bronze(warehouse: Warehouse, data_dir: str) -> None:
    responses = read_input(warehouse.spark, data_dir, "search_pages")
    load.load_full_runs(warehouse, responses)
    enforce_quality_gate(
        build_quality_report(load.append_complement_runs(warehouse, responses))
    )


def _run_silver(warehouse: Warehouse, data_dir: str) -> None:
    baselines = read_input(warehouse.spark, data_dir, "qa_baselines")
    build_silver(warehouse, warehouse.read(load.CAPTURES), baselines)


def _run_gold(warehouse: Warehouse, data_dir: str) -> None:
    baselines = read_input(warehouse.spark, data_dir, "qa_baselines")
    build_gold(
        warehouse,
        warehouse.read(silver.CASES),
        warehouse.read(silver.CLASSIFIED_MOVEMENTS),
        baselines,
    )


LAYERS = {
    "bronze": Layer(_run_bronze, [load.CAPTURES]),
    "silver": Layer(_run_silver, silver.ALL),
    "gold": Layer(_run_gold, gold.ALL),
}
LOAD_HISTORY = TableSpec(
    "historico_cargas",
    "The size of every table each time its layer was rebuilt, to spot a load that shrank or jumped.",
    {
        "executado_em": "timestamp",
        "camada": "string",
        "table_name": "string",
        "row_count": "bigint",
    },
    gold.COMMENTS
    | {
        "camada": "The layer: bronze, silver or gold.",
        "row_count": "Rows in the table as stored.",
    },
)
TABLES = {spec.name: spec for layer in LAYERS.values() for spec in layer.tables} | {
    LOAD_HISTORY.name: LOAD_HISTORY
}


def refresh(
    warehouse: Warehouse, data_dir: str, only_layer: str | None = None
) -> dict[str, int]:
    """Rebuild the layers in order, recording and returning the row count of every table written.

    If the previous refresh of this warehouse was interrupted, its completed layers are skipped.
    ``only_layer`` rebuilds a single layer, provided that its upstream layers are complete.
    """
    commit_log = CommitLog(warehouse.spark, f"{warehouse.root}/_refresh")
    layer_names = list(LAYERS)
    completed_count = _count_completed_layers(commit_log.entries())
    if only_layer is None:
        pending_layers = layer_names[completed_count:] or layer_names
    elif layer_names.index(only_layer) <= completed_count:
        pending_layers = [only_layer]
    else:
        raise LayerNotReadyError(
            f"can't build the {only_layer} layer: the {layer_names[completed_count]} layer isn't finished"
        )

    started_at, row_counts = datetime.now(UTC), {}
    for name in pending_layers:
        commit_log.record(f"{name}.started")
        LAYERS[name].run(warehouse, data_dir)
        row_counts |= _record_table_sizes(warehouse, name, started_at)
        commit_log.record(f"{name}.finished")
    return row_counts


def full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process the search responses through all three layers and return the stored mart.

    Pass the ``location`` of an interrupted run to resume it. Without one, the job starts from scratch.
    """
    warehouse = Warehouse(spark, location)
    refresh(warehouse, data_dir)
    return warehouse.read(gold.MART)


def _record_table_sizes(
    warehouse: Warehouse, layer: str, run_time: datetime
) -> dict[str, int]:
    row_counts = dict(
        warehouse.sizes(LAYERS[layer].tables)
        .select("table_name", "row_count")
        .collect()
    )
    for table, row_count in sorted(row_counts.items()):
        log.info("%s layer: %s has %d rows", layer, table, row_count)
    entries = literal_frame(
        warehouse.spark, row_counts.items(), "table_name string, row_count bigint"
    )
    warehouse.append(
        LOAD_HISTORY,
        entries.withColumns({"executado_em": F.lit(run_time), "camada": F.lit(layer)}),
    )
    return row_counts


def _count_completed_layers(entries: Sequence[str]) -> int:
    """Count the consecutive layers, from the first, that are complete and up to date with their upstream tables."""
    if not entries:
        return 0
    layer, _, state = entries[-1].partition(".")
    return list(LAYERS).index(layer) + (state == "finished")
