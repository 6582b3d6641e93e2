"""The reports, each a function of (tables, config) returning a DataFrame.

``sql/`` holds, for reports whose result is fully determined by their rules,
the same report written as plain SQL over the input tables (DuckDB dialect,
default parameters). The tests run both and compare; a reader can also take
the SQL as the report's executable specification.
"""

from __future__ import annotations

from importlib import resources


def report_sql_names() -> list[str]:
    """Names of the reports that have a SQL statement of their rules."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def report_sql(name: str) -> str:
    """The SQL statement of one report's rules."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
