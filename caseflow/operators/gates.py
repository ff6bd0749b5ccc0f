"""Data quality gates that abort a load when a check fails."""

from collections.abc import Mapping


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails. ``checks`` lists the names of the failed checks."""

    def __init__(self, gate: str, checks: list[str]):
        super().__init__(f"{gate} failed: {', '.join(checks)}")
        self.gate = gate
        self.checks = checks


def enforce_checks(gate: str, checks: Mapping[str, bool]) -> None:
    """Raise :class:`QualityGateError` if any check failed."""
    failed = [name for name, passed in checks.items() if not passed]
    if failed:
        raise QualityGateError(gate, failed)
