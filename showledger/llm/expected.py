"""Load the DuckDB SQL that computes expected results for the exact corpus queries. Test-only."""

from __future__ import annotations

from pathlib import Path


def read_expected_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
