"""SQL predicates on mart rows that define the case populations under study."""

from caseflow.domain import CaseClass

IS_RECOVERY = f"classe_codigo = {CaseClass.RECOVERY} AND escopo_lei_atual"
IS_OUT_OF_COURT = (
    f"classe_codigo = {CaseClass.OUT_OF_COURT_RECOVERY} AND escopo_lei_atual"
)
IS_BANKRUPTCY = f"classe_codigo = {CaseClass.BANKRUPTCY}"
IS_APPEAL = f"classe_codigo = {CaseClass.APPEAL}"
IS_RELIEF_CASE = f"classe_codigo IN {CaseClass.URGENT_RELIEF}"
IS_CREDITOR_INCIDENT = f"classe_codigo IN {CaseClass.CREDITOR_INCIDENTS}"
