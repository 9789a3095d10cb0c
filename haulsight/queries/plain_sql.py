"""Reference implementations of the queries in single-node SQL (DuckDB dialect) over the input tables.

The tests validate the Spark jobs against these statements. A statement may select from the views in ``sql/views``
and from other statements by name.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


@cache
def _read_sql_files(folder) -> dict[str, str]:
    entries = sorted(
        (entry for entry in folder.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return the direct and transitive view dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in views
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_view_dependencies(views[dep], views), dep)
        )
    )


def inline_views(sql: str) -> str:
    """Make ``sql`` self-contained by inlining the views and statements it depends on as CTEs."""
    views = _read_sql_files(_SQL_DIR / "views") | _read_sql_files(_SQL_DIR)
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(sql, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statements() -> dict[str, str]:
    """Return a self-contained statement for each query expressible in SQL, keyed by query name."""
    return {name: inline_views(sql) for name, sql in _read_sql_files(_SQL_DIR).items()}
