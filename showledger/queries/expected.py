"""Expected query results, defined as DuckDB SQL over views named after a dataset's tables.

Each file under ``sql`` is a single unoptimized SELECT that may reference other files by name.
The tests compare Spark output against these queries; the jobs never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in (Path(__file__).parent / "sql").rglob("*.sql")
}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def load_expected_sql(name: str, from_deliveries: bool = False) -> str:
    """Return a standalone statement for the named SQL file; see ``prepend_dependency_ctes``."""
    return prepend_dependency_ctes(
        f"SELECT * FROM {_SQL_FILES[name].stem}", from_deliveries
    )


def prepend_dependency_ctes(statement: str, from_deliveries: bool = False) -> str:
    """Prepend a CTE for each SQL file that a SELECT references, directly or transitively.

    With ``from_deliveries``, bronze is derived from the delivered files instead of the input tables.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        if from_deliveries:
            sql = sql.replace("FROM bronze_", "FROM loaded_")
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                ctes[name] = resolve_dependencies(_SQL_FILES[name].read_text())
        return sql

    statement = resolve_dependencies(statement)
    cte_clause = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clause}\n{statement}" if ctes else statement
