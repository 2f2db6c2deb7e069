"""Reference implementations of the plans in plain DuckDB SQL, not designed to scale.

Each file is a single SELECT over the input tables and other SQL files, which it references as tables.
A file named after a plan defines that plan's expected result. The others define intermediate steps or
the exact values used to evaluate an estimate or model. Tests compare plan output against these queries.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build a standalone query over the input tables, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    referenced_tables = set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql(name)))
    return [
        dependency
        for query_name in names()
        if query_name in referenced_tables
        for dependency in _resolve_dependencies(query_name)
    ] + [name]
