"""Reference SQL for validating job results against a second engine.

The ``sql`` directory next to each group of jobs contains one DuckDB statement per result. The statements
favour clarity over scalability, including cross joins, and Spark never runs them. A statement may
reference the input tables and, by name, any other statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def list_spec_names() -> list[str]:
    """Return the names of all SQL specs."""
    return list(_load_statements())


def get_spec_sql(name: str) -> str:
    """Return the named spec as a self-contained query that depends only on the input tables."""
    return prepend_spec_ctes(_load_statements()[name])


def prepend_spec_ctes(statement: str) -> str:
    """Prepend the specs that ``statement`` references, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
