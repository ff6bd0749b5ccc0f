"""Audits of the classification rules: coverage, overlaps and missed matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.stats import count_where
from caseflow.operators.rules import (
    MATCHES_COLUMN,
    match_count,
    first_match_value,
    with_rule_matches,
)
from caseflow.plans.silver.classification import classify
from caseflow.plans.silver.event_rules import get_revised_rules, get_standard_rules
from caseflow.plans.silver.movements import deduplicate_movements


def compute_milestone_coverage(milestones: DataFrame) -> DataFrame:
    """Count milestones per category and rule."""
    return milestones.groupBy("categoria_evento", "regra_aplicada").agg(
        F.count("*").alias("n")
    )


def count_rule_overlaps(
    cleaned: DataFrame, movements: DataFrame | None = None
) -> DataFrame:
    """Count distinct movements and cases for each pair of an applied rule and a later rule that it shadows.

    ``movements`` is the source log of ``cleaned``; see :func:`deduplicate_movements`.
    """
    rules = get_standard_rules()
    rule_ids = [rule.rule_id for rule in rules]
    multi_match_movements = deduplicate_movements(
        with_rule_matches(cleaned, rules).filter(match_count() > 1), movements
    )
    rule_pairs = multi_match_movements.select(
        "numero_processo",
        first_match_value(rule_ids).alias("regra_vencedora"),
        F.explode(F.map_from_arrays(F.lit(rule_ids), MATCHES_COLUMN)).alias(
            "regra_encoberta", "matched"
        ),
    )
    shadowed_matches = rule_pairs.filter(
        "matched AND regra_encoberta <> regra_vencedora"
    )
    return _count_movements_and_cases(
        shadowed_matches, ["regra_vencedora", "regra_encoberta"]
    )


def compute_revision_impact(movement_fact: DataFrame) -> DataFrame:
    """Count movements and cases for each pair of categories assigned by the standard and revised rules."""
    for column_name, rules in {
        "categoria_atual": get_standard_rules(),
        "categoria_revisada": get_revised_rules(),
    }.items():
        movement_fact = with_rule_matches(movement_fact, rules).withColumn(
            column_name, first_match_value([rule.category for rule in rules])
        )
    return _count_movements_and_cases(
        movement_fact, ["categoria_atual", "categoria_revisada"]
    )


def profile_approval_terms(movement_fact: DataFrame) -> DataFrame:
    """List movement names that mention an approval or a plan, and how often each is classified as a plan approval."""
    term_flags = {
        "tem_homolog": F.expr("contains(lower(movimento_nome), 'homolog')"),
        "tem_plano": F.expr("contains(lower(movimento_nome), 'plano')"),
    }
    candidates = classify(
        movement_fact.withColumns(term_flags).filter(" OR ".join(term_flags))
    )
    group_columns = ["movimento_codigo", "movimento_nome", *term_flags]
    return _count_movements_and_cases(
        candidates, group_columns, marcados_r12=count_where("regra_aplicada = 'R12'")
    )


def _count_movements_and_cases(
    df: DataFrame, group_columns: Sequence[str], **extra_counts: Column
) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("movimentos"),
        F.count_distinct("numero_processo").alias("processos"),
        *(count_expr.alias(name) for name, count_expr in extra_counts.items()),
    )
