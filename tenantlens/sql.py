"""Reference implementations of each query in plain DuckDB SQL.

The statements are in the `sql` directory next to each query's code. They are written for clarity
rather than scale, and the tests compare the Spark results against them.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent
SHARED_FOLDER = PACKAGE / "sources" / "sql"
SHARED_VIEWS = {path.stem: path for path in SHARED_FOLDER.glob("*.sql")}
STATEMENTS = {
    path.stem: path for path in PACKAGE.rglob("*.sql") if path.parent != SHARED_FOLDER
}


def build_equivalent_sql(query_name: str) -> str:
    """Build a self-contained statement over the source tables, inlining shared views as CTEs."""
    statement = STATEMENTS[query_name].read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the shared views that a statement transitively depends on, in topological order."""
    views = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        if name in SHARED_VIEWS:
            view_sql = SHARED_VIEWS[name].read_text()
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
