"""DuckDB SQL reference implementations that independently validate the exact corpus reports."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
