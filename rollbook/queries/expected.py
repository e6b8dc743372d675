"""Independent DuckDB reference SQL for the queries, written against views named after the exported tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def expected_sql(query_name: str) -> str:
    """Return a query's reference SQL, prepending the shared views it uses from ``sql/views`` as CTEs."""
    return _prepend_view_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def _prepend_view_ctes(statement: str) -> str:
    table_names = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement))
    view_paths = [(name, _SQL_DIR / "views" / f"{name}.sql") for name in table_names]
    ctes = [
        f"{name} AS (\n{_prepend_view_ctes(path.read_text(encoding='utf-8'))})"
        for name, path in view_paths
        if path.is_file()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )
