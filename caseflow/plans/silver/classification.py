"""Classify cleaned movements as legal events using priority-ordered code and text rules."""

import logging
from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.domain import MovementCode
from caseflow.operators.frames import compute_once, literal_frame
from caseflow.operators.rules import (
    MATCHES_COLUMN,
    Rule,
    match_count,
    first_match_value,
    last_match_value,
    get_rule_error,
    with_rule_matches,
)
from caseflow.plans.silver.event_rules import (
    EVENT_RULES,
    MILESTONE_RULES,
    EventRule,
    may_match_sql,
    get_standard_rules,
)
from caseflow.plans.silver.movements import clean_movements, deduplicate_movements
from caseflow.session import resolve_with_settings

log = logging.getLogger(__name__)


def build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, so that any classification can be traced to its condition."""
    rows = [
        (rule.rule_id, rule.category, rule.description, rule.condition)
        for rule in rules
    ]
    return literal_frame(
        spark,
        rows,
        "regra_id string, categoria_evento string, descricao string, condicao_sql string",
    )


def classify(
    cleaned_movements: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Add the category and id of the first matching rule, the id of the last, and the match count."""
    rules = get_standard_rules() if rules is None else rules
    rule_ids = [rule.rule_id for rule in rules]
    classification_columns = {
        "categoria_evento": first_match_value([rule.category for rule in rules]),
        "regra_aplicada": first_match_value(rule_ids),
        "ultima_regra": last_match_value(rule_ids),
        "qtd_regras": match_count(),
    }
    return (
        with_rule_matches(cleaned_movements, rules)
        .withColumns(classification_columns)
        .drop(MATCHES_COLUMN)
    )


def find_event_candidates(
    movements: DataFrame,
    rules: Sequence[EventRule] = EVENT_RULES,
    include_condition: str = "false",
) -> DataFrame:
    """Filter to movements that might match one of ``rules`` or that satisfy ``include_condition``, then clean them."""
    is_candidate = F.expr(f"{include_condition} OR {may_match_sql(rules)}")
    # Spark can't prune nested fields across compute_once, so select the two required fields first.
    pruned_complements = F.expr(
        "struct(complementos.nome AS nome, complementos.descricao AS descricao)"
    )
    pruned_movements = movements.withColumn("complementos", pruned_complements)
    return clean_movements(
        compute_once(pruned_movements, "wanted", is_candidate).filter("wanted")
    )


def find_events(movements: DataFrame) -> DataFrame:
    """Return the cleaned, classified movements that have a category, without deduplicating or shuffling."""
    return classify(find_event_candidates(movements)).filter(
        "categoria_evento IS NOT NULL"
    )


def find_milestone_events(movements: DataFrame) -> DataFrame:
    """Return the cleaned, classified movements that can determine a lifecycle milestone date.

    No shuffle is needed. Duplicates are kept, as they don't affect the earliest date.
    """
    candidates = find_event_candidates(
        movements, MILESTONE_RULES, f"movimento_codigo = {MovementCode.ROUTINE_ORDER}"
    )
    return classify(candidates, [rule.as_rule() for rule in MILESTONE_RULES])


def dated_milestones(classified: DataFrame) -> DataFrame:
    """Return the movements that have a category and a date string with at least day precision."""
    return classified.filter("categoria_evento IS NOT NULL AND precisao_suficiente")


def validate_rule_table(
    rule_table: DataFrame, movement_fact: DataFrame
) -> tuple[dict[int, Rule], dict[int, str]]:
    """Validate analyst-defined rules and return the valid rules and the error messages, both keyed by priority."""
    valid_rules, errors = {}, {}
    for row in sorted(rule_table.collect(), key=attrgetter("ordem")):
        rule = Rule(row.regra_id, row.categoria_evento, row.descricao, row.condicao_sql)
        error = get_rule_error(rule, movement_fact)
        if error is None:
            valid_rules[row.ordem] = rule
        else:
            errors[row.ordem] = f"{rule.rule_id}: {error}"
    return valid_rules, errors


def apply_rule_table(cleaned_movements: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return the distinct movements that match any analyst-defined rule. Invalid rules are logged and skipped.

    Within a condition, a failed cast, an overflow or a division by zero yields null, which counts as no match.
    Conditions are executed as raw SQL, so only trusted users should have write access to the rule table.
    """
    # Never executed: provides the schema for rule validation without the sizing pass that deduplication runs.
    fact_template = cleaned_movements.groupBy(*cleaned_movements.columns).agg(
        F.count("*").alias("qtd_ocorrencias")
    )
    valid_rules, errors = validate_rule_table(rule_table, fact_template)
    for priority, error in errors.items():
        log.warning("skipping the rule with priority %d, %s", priority, error)
    rules = list(valid_rules.values())

    def filter_matches(movements: DataFrame) -> DataFrame:
        flagged = resolve_with_settings(
            movements,
            {"spark.sql.ansi.enabled": "false"},
            lambda df: with_rule_matches(df, rules),
        )
        return flagged.filter(F.array_contains(MATCHES_COLUMN, True))

    # Unless a rule references the occurrence count, only matching movements need to be deduplicated.
    uses_occurrence_count = any(
        "qtd_ocorrencias" in rule.condition.lower() for rule in rules
    )
    matches = (
        filter_matches(deduplicate_movements(cleaned_movements))
        if uses_occurrence_count
        else deduplicate_movements(filter_matches(cleaned_movements), cleaned_movements)
    )
    return matches.select(
        *fact_template.columns,
        first_match_value(list(valid_rules), data_type="bigint").alias("ordem"),
        first_match_value([rule.rule_id for rule in rules]).alias("regra_id"),
        first_match_value([rule.category for rule in rules]).alias("categoria_evento"),
        match_count().alias("qtd_regras"),
    )
