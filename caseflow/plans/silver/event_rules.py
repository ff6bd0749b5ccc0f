"""Standard rules for classifying movements as legal events."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from caseflow.domain import CaseClass, MovementCode
from caseflow.functions.text import fold, normalize_text_sql, contains_any_sql
from caseflow.operators.rules import Rule


@dataclass(frozen=True)
class EventRule:
    """A rule that identifies an event by a match on any of a movement's code, name or complements.

    Patterns are lower-case substrings in which ``*`` is a wildcard for any characters. If ``classes``
    is given, the rule applies only to cases of these classes.
    """

    rule_id: str
    category: str
    description: str
    codes: Sequence[int] = ()
    names: Sequence[str] = ()
    complements: Sequence[str] = ()
    classes: Sequence[int] = ()

    def as_rule(self, ignore_accents: bool = False) -> Rule:
        """Convert to a :class:`Rule` with a SQL condition on cleaned movements."""
        conditions = [_in_list_sql("movimento_codigo", self.codes)]
        for column, patterns in {
            "movimento_nome": self.names,
            "complementos_txt": self.complements,
        }.items():
            if ignore_accents:
                conditions.append(
                    contains_any_sql(normalize_text_sql(column), *map(fold, patterns))
                )
            else:
                conditions.append(contains_any_sql(f"lower({column})", *patterns))
        return Rule(
            self.rule_id,
            self.category,
            self.description,
            self.within_classes(_any_of_sql(conditions)),
        )

    def within_classes(self, condition: str) -> str:
        """Restrict a SQL condition to this rule's case classes, if it has any."""
        return (
            f"{_in_list_sql('classe_codigo_mov', self.classes)} AND ({condition})"
            if self.classes
            else condition
        )


# The nine rules, highest priority first, with their ids, categories, movement codes and text patterns.
_APPROVAL_PATTERNS = ("homolog*plano", "plano*homologado")
PLAN_APPROVAL = EventRule(
    "R12",
    "homologacao_plano",
    "Approval of the plan, in a recovery of either kind.",
    names=_APPROVAL_PATTERNS,
    complements=_APPROVAL_PATTERNS,
    classes=[CaseClass.OUT_OF_COURT_RECOVERY, CaseClass.RECOVERY],
)
EVENT_RULES = (
    PLAN_APPROVAL,
    EventRule(
        "R11",
        "decretao_falencia",
        "Bankruptcy decree.",
        codes=[MovementCode.BANKRUPTCY_DECREE],
    ),
    EventRule(
        "R13", "extincao", "Discharge or extinction.", codes=MovementCode.ENDINGS
    ),
    EventRule(
        "R14",
        "encerramento",
        "Closing or archiving.",
        names=["encerra", "arquivamento"],
    ),
    EventRule(
        "R9",
        "processamento_rj",
        "Grant, by wording.",
        names=["processamento"],
        classes=[CaseClass.RECOVERY],
    ),
    EventRule(
        "R10", "deferimento_estrito", "Grant, by its code.", codes=[MovementCode.GRANT]
    ),
    EventRule(
        "R15",
        "tutela_urgencia",
        "Any ruling on urgent relief.",
        names=["tutela", "liminar"],
    ),
    EventRule(
        "R16",
        "tutela_deferida",
        "A request conceded.",
        names=["conced"],
        complements=["concedida"],
    ),
    EventRule(
        "R17",
        "tutela_indeferida",
        "A request denied.",
        names=["indefere", "não conced"],
    ),
)

# The last two rules aren't used for milestones. They have the lowest priority, so omitting them affects no other rule.
MILESTONE_RULES = EVENT_RULES[:-2]


def get_standard_rules() -> list[Rule]:
    """Return the rules used for all duration calculations."""
    return [rule.as_rule() for rule in EVENT_RULES]


def get_revised_rules() -> list[Rule]:
    """Return accent-insensitive versions of the standard rules, with denied requests checked before granted ones.

    In the standard order "não concedida" is classified as granted, because it contains "conced".
    """
    *other_rules, granted_rule, denied_rule = (
        rule.as_rule(ignore_accents=True) for rule in EVENT_RULES
    )
    return [*other_rules, denied_rule, granted_rule]


def may_match_sql(rules: Sequence[EventRule]) -> str:
    """Build a cheap SQL prefilter on raw movements that is true whenever any of ``rules`` matches.

    It filters out most movements before dates are parsed and complements are flattened.
    """
    complement_text_sql = (
        "lower(concat_ws(' ', complementos.nome, complementos.descricao))"
    )
    conditions = [
        _in_list_sql(
            "movimento_codigo", [code for rule in rules for code in rule.codes]
        ),
        contains_any_sql(
            "lower(movimento_nome)",
            *_extract_keywords(name for rule in rules for name in rule.names),
        ),
    ]
    for rule in rules:
        if rule.complements:
            conditions.append(
                rule.within_classes(
                    contains_any_sql(
                        complement_text_sql, *_extract_keywords(rule.complements)
                    )
                )
            )
    return _any_of_sql(conditions)


def _extract_keywords(patterns: Iterable[str]) -> list[str]:
    """Return a short list of keywords such that any text matching a pattern contains at least one of them."""
    keywords: list[str] = []
    for pattern in sorted(patterns, key=len):
        if not any(keyword in pattern for keyword in keywords):
            keywords.append(max(re.split(r"\W+", pattern), key=len))
    return keywords


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(filter(None, conditions))


def _in_list_sql(column: str, codes: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, codes))})" if codes else ""
