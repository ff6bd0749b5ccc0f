"""Rebuilding the cleaned layer. Each table is derived from the stored table before it."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.concurrency import run_concurrently
from caseflow.plans.silver import tables
from caseflow.plans.silver.cases import (
    case_subject_bridge,
    build_cases_and_rejects,
    subject_catalog,
    unit_name_variants,
)
from caseflow.plans.silver.classification import (
    classify,
    dated_milestones,
    build_rule_table,
    get_standard_rules,
)
from caseflow.plans.silver.documents import (
    filter_invalid_captures,
    filter_valid_captures,
)
from caseflow.plans.silver.movements import movement_fact, explode_movements
from caseflow.storage.warehouse import Warehouse, get_table_sizes
from caseflow.storage.workspace import scratch

log = logging.getLogger(__name__)


def build_silver(
    warehouse: Warehouse, captures: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Overwrite all cleaned tables and the quarantine, reading the captures once. Returns the stored metrics."""
    started = datetime.now(UTC)
    with scratch(warehouse.spark) as keep:
        sorted_out = keep(build_cases_and_rejects(captures))
        run_concurrently(
            warehouse.spark,
            [
                lambda: _write_derived_tables(
                    warehouse, write_cases(warehouse, filter_valid_captures(sorted_out))
                ),
                lambda: warehouse.overwrite(
                    tables.QUARANTINE, filter_invalid_captures(sorted_out)
                ),
                lambda: warehouse.overwrite(
                    tables.RULES,
                    build_rule_table(warehouse.spark, get_standard_rules()),
                ),
            ],
        )
    metrics = compute_layer_metrics(warehouse).join(baselines, "metrica", "left")
    return warehouse.overwrite(
        tables.QUALITY, metrics.withColumn("executado_em", F.lit(started))
    )


def write_cases(warehouse: Warehouse, typed_cases: DataFrame) -> DataFrame:
    """Overwrite the case table and log how many cases have no filing date. Returns it as stored."""
    cases = warehouse.overwrite(tables.CASES, typed_cases)
    undated = cases.filter("data_ajuizamento IS NULL").count()
    log.log(
        logging.WARNING if undated else logging.INFO,
        "%d cases have no readable filing date",
        undated,
    )
    return cases


def compute_layer_metrics(warehouse: Warehouse) -> DataFrame:
    """The nine row counts by which a run of the layer is judged, taken from the stored tables."""
    movements = warehouse.read(tables.MOVEMENTS)
    classified = warehouse.read(tables.CLASSIFIED_MOVEMENTS)
    counted = {
        "processos_distintos": warehouse.read(tables.CASES),
        "movimentos_totais": movements,
        "movimentos_com_data_valida": movements.filter("precisao_suficiente"),
        "eventos_classificados_por_regra": classified.filter(
            "categoria_evento IS NOT NULL"
        ),
        "marcos_processuais_datados": warehouse.read(tables.MILESTONES),
        "variantes_de_orgao": warehouse.read(tables.UNIT_VARIANTS),
        "assuntos": warehouse.read(tables.SUBJECTS),
        "pontes": warehouse.read(tables.CASE_SUBJECTS),
        "quarentena": warehouse.read(tables.QUARANTINE),
    }
    return get_table_sizes(counted).selectExpr(
        "table_name AS metrica", "row_count AS valor"
    )


def _write_derived_tables(warehouse: Warehouse, cases: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        [
            lambda: _write_movements(warehouse, cases),
            lambda: _write_subjects(warehouse, cases),
            lambda: warehouse.overwrite(
                tables.UNIT_VARIANTS, unit_name_variants(cases)
            ),
            lambda: warehouse.overwrite(tables.CASE_DIMENSION, cases),
        ],
    )


def _write_movements(warehouse: Warehouse, cases: DataFrame) -> None:
    fact = warehouse.overwrite(
        tables.MOVEMENTS, movement_fact(explode_movements(cases))
    )
    classified = warehouse.overwrite(tables.CLASSIFIED_MOVEMENTS, classify(fact))
    warehouse.overwrite(tables.MILESTONES, dated_milestones(classified))


def _write_subjects(warehouse: Warehouse, cases: DataFrame) -> None:
    bridge = warehouse.overwrite(tables.CASE_SUBJECTS, case_subject_bridge(cases))
    warehouse.overwrite(tables.SUBJECTS, subject_catalog(bridge))
