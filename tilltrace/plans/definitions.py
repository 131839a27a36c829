"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each `<name>.sql` file sits next to the query of that name and defines its expected result without optimising
for scale, so tests can compare the Spark output against it. Definitions may use the shared views in `views/`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that `sql` transitively depends on, in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            view_sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views


def inline_shared_views(sql: str) -> str:
    """Return `sql` with the shared views it uses prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_sql_definitions() -> dict[str, str]:
    """Load a self-contained SQL statement over the input tables for each query that has an exact definition."""
    paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _VIEWS_DIR
    )
    return {
        path.stem: inline_shared_views(path.read_text(encoding="utf-8"))
        for path in paths
    }
