"""Catalogue jobs expressed as DataFrame plans.

Beside the plans, ``sql/`` holds an independent SQL statement of what many of
them compute, written for DuckDB over the same tables; the tests compare the
two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what the named query returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
