"""The flat table with one row per case from which the research questions are answered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseflow.plans.gold.dimensions import UNIT_KEY, with_unit_type
from caseflow.plans.gold.incidents import with_linked_counts
from caseflow.plans.gold.lifecycle import build_case_timeline
from caseflow.plans.silver.cases import with_legal_regime

# Maps lifecycle fact columns to their analyst-facing names in the mart.
_MART_COLUMN_MAPPING = {
    "data_deferimento_rj": "data_processamento_efetivo",
    "dias_ate_deferimento_rj": "dias_distribuicao_processamento",
    "data_homologacao_prj": "data_homologacao_plano",
    "data_decretacao_falencia": "data_decretao_falencia",
    "dias_ate_falencia": "dias_ate_convolucao",
    "data_encerramento_processo": "data_encerramento",
    "dias_tramitacao_total": "dias_duracao_processo_total",
}


def to_mart_columns(timeline: DataFrame) -> DataFrame:
    """Add the mart-only flags to a case timeline and rename its columns to match the mart schema."""
    flagged = timeline.selectExpr(
        "*", "data_primeira_tutela <= data_deferimento_rj AS tutela_antes_processamento"
    )
    return with_legal_regime(flagged).withColumnsRenamed(_MART_COLUMN_MAPPING)


def build_core_mart(
    cases: DataFrame, events: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the mart columns that depend only on a case and its own movements.

    These are sufficient for most research questions. ``keep`` lists extra columns of ``cases`` to pass through.
    """
    case_attributes = cases.select(
        "numero_processo", "classe_codigo", "data_ajuizamento", *keep
    )
    return to_mart_columns(build_case_timeline(case_attributes, events))


def case_mart(cases: DataFrame, events: DataFrame) -> DataFrame:
    """Build all mart columns and their underlying milestones, without the star schema's surrogate keys."""
    core_mart = build_core_mart(cases, events, keep=["classe_nome", *UNIT_KEY])
    return with_linked_counts(with_unit_type(core_mart, cases), cases)
