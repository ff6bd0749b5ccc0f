"""Run the research questions against a stored mart, individually or as a batch."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caseflow.operators.concurrency import run_concurrently
from caseflow.operators.frames import union_all
from caseflow.plans.gold import tables
from caseflow.plans.questions import (
    appeals,
    bankruptcies,
    grants,
    incidents,
    out_of_court,
    protection,
    relief,
    units,
)
from caseflow.storage.warehouse import Warehouse
from caseflow.storage.workspace import materialize


class QuestionUnavailableError(RuntimeError):
    """Raised when a question is unknown or no mart is stored."""


class AnswerSpec(NamedTuple):
    """Definition of a result table: the function that computes it from the mart, its key column and its sort order.

    Rows are published in ascending order, by the SQL expression ``order`` (nulls first) and then by key.
    """

    compute: Callable[[DataFrame], DataFrame]
    key: str | None = None
    order: str | None = None

    @property
    def group(self) -> str:
        """SQL expression for the row key as a string."""
        return f"coalesce(CAST({self.key} AS string), 'null')" if self.key else "'all'"

    @property
    def sort_key(self) -> Column:
        """Sort expression that defines the published row order."""
        return F.expr(f"struct({self.order or self.group}, {self.group})")

    def in_order(self, mart: DataFrame) -> DataFrame:
        """Compute the sorted result. One partition suffices: the row count never exceeds the number of outcome types."""
        return (
            self.compute(mart).coalesce(1).sortWithinPartitions(self.sort_key)
            if self.key
            else self.compute(mart)
        )


ANSWERS = {
    "grant_duration": AnswerSpec(grants.grant_duration),
    "grant_window_edges": AnswerSpec(grants.window_edges),
    "stay_duration": AnswerSpec(protection.stay_duration),
    "stay_upper_bound": AnswerSpec(protection.stay_upper_bound),
    "bankruptcy_coverage": AnswerSpec(bankruptcies.coverage),
    "bankruptcy_by_regime": AnswerSpec(
        bankruptcies.duration_by_regime, "regime_legal", "-qtd_falencias"
    ),
    "unit_type_contrast": AnswerSpec(
        units.type_contrast, "eh_especializada", "eh_especializada"
    ),
    "unit_type_effect_size": AnswerSpec(
        units.effect_size, "metrica", "metrica <> 'processamento'"
    ),
    "duration_by_outcome": AnswerSpec(
        units.duration_by_outcome, "cenario_desfecho", "-n"
    ),
    "conversion_rates": AnswerSpec(bankruptcies.conversion_rates),
    "out_of_court_board": AnswerSpec(out_of_court.board),
    "out_of_court_by_outcome": AnswerSpec(
        out_of_court.by_outcome, "cenario_desfecho", "-n"
    ),
    "out_of_court_coherence": AnswerSpec(out_of_court.coherence),
    "incident_incidence": AnswerSpec(incidents.incidence),
    "incident_contrast": AnswerSpec(incidents.contrast, "grupo"),
    "relief_incidence": AnswerSpec(relief.incidence),
    "relief_case_precedence": AnswerSpec(relief.case_precedence),
    "appeal_window_attribution": AnswerSpec(appeals.window_attribution),
    "appeal_key_diagnostic": AnswerSpec(appeals.key_diagnostic),
}


def run_question(warehouse: Warehouse, question: str) -> DataFrame:
    """Return the result of one question in published order. Reads only the stored mart and writes nothing."""
    if question not in ANSWERS:
        raise QuestionUnavailableError(
            f"unknown question {question!r}; choose one of {', '.join(ANSWERS)}"
        )
    return ANSWERS[question].in_order(_read_mart(warehouse))


def run_all_questions(warehouse: Warehouse) -> DataFrame:
    """Run all questions concurrently and return their metrics in long format, with each group's position in ``posicao``."""
    warehouse.declare(tables.MART)

    def materialize_result(question: str) -> DataFrame:
        sorted_rows = F.sort_array(
            F.collect_list(
                F.struct(ANSWERS[question].sort_key, F.struct("*").alias("result"))
            )
        )
        ranked_result = (
            run_question(warehouse, question)
            .select(F.posexplode(sorted_rows))
            .selectExpr("col.result.*", "pos + 1 AS posicao")
        )
        return materialize(_unpivot_result(question, ranked_result, "posicao"))

    return union_all(
        run_concurrently(
            warehouse.spark,
            [partial(materialize_result, question) for question in ANSWERS],
        )
    )


def publish_answers(warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``answer_<name>`` table for every question, using only the stored mart as input.

    Returns the metrics from the published tables in long format: question, group, measure and value.
    """
    mart = _read_mart(warehouse)

    def publish_result(question: str, spec: AnswerSpec) -> DataFrame:
        return _unpivot_result(
            question, warehouse.publish(f"answer_{question}", spec.in_order(mart))
        )

    return union_all(
        run_concurrently(
            warehouse.spark,
            [partial(publish_result, *entry) for entry in ANSWERS.items()],
        )
    )


def _unpivot_result(
    question: str, result: DataFrame, *passthrough_cols: str
) -> DataFrame:
    measure_cols = [
        field.name
        for field in result.drop(*passthrough_cols).schema
        if isinstance(field.dataType, NumericType)
    ]
    stack_args = ", ".join(f"'{name}', CAST({name} AS double)" for name in measure_cols)
    id_exprs = f"'{question}' AS question", f"{ANSWERS[question].group} AS grupo"
    return result.selectExpr(
        *id_exprs,
        f"stack({len(measure_cols)}, {stack_args}) AS (measure, valor)",
        *passthrough_cols,
    )


def _read_mart(warehouse: Warehouse) -> DataFrame:
    if not warehouse.is_stored(tables.MART):
        raise QuestionUnavailableError(
            f"no mart is stored in {warehouse.root}; refresh that warehouse first"
        )
    return warehouse.read(tables.MART)
