"""Link creditor claims and objections to their main case using a key derived from the case number."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caseflow.domain import CaseClass
from caseflow.functions.case_number import LINK_KEY, with_link_key
from caseflow.functions.stats import count_where
from caseflow.operators.joins import LookupTable

INCIDENT_COUNTS = {
    "qtd_habilitacoes": f"classe_codigo = {CaseClass.CLAIM} AND data_ajuizamento IS NOT NULL",
    "qtd_impugnacoes": f"classe_codigo = {CaseClass.OBJECTION} AND data_ajuizamento IS NOT NULL",
}


def incident_fact(cases: DataFrame) -> DataFrame:
    """Return the claims and objections that have a filing date, with their link key."""
    return with_link_key(cases.filter(_any_of_sql(INCIDENT_COUNTS)))


def with_linked_counts(
    df: DataFrame, cases: DataFrame, conditions: Mapping[str, str] = INCIDENT_COUNTS
) -> DataFrame:
    """Add the link key and, for each named condition, the count of matching ``cases`` with that key.

    Cases are aggregated per key before the join. If the counts are too large to broadcast,
    skewed keys are split across tasks.
    """
    counts_per_key = (
        with_link_key(cases.filter(_any_of_sql(conditions)))
        .groupBy(*LINK_KEY)
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    joined = LookupTable(counts_per_key, LINK_KEY).join_to(
        with_link_key(df), spread_by=["numero_processo"]
    )
    return joined.fillna(0, subset=list(conditions))


def count_linked_cases(cases: DataFrame) -> DataFrame:
    """Count the claims, objections and recovery cases that share each case's link key."""
    conditions = INCIDENT_COUNTS | {
        "qtd_rj_na_chave": f"classe_codigo = {CaseClass.RECOVERY}"
    }
    return with_linked_counts(cases, cases, conditions).select(
        "numero_processo", *LINK_KEY, *conditions
    )


def _any_of_sql(conditions: Mapping[str, str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions.values())
