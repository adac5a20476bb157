"""DuckDB SQL reference implementations, used to independently verify query results.

Each ``<query>.sql`` implements one query as directly as possible, using interval joins and
recursion where the Spark code avoids them. It can reference shared views in ``views`` by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """List the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including the views it depends on."""
    return prepend_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_views(query: str) -> str:
    """Prepend the query's direct and transitive view dependencies as CTEs."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_DIR.glob("views/*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{views[name]})"

    collect_dependencies(query)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query
