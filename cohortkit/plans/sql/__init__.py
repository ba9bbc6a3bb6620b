"""DuckDB SQL that states what some queries return, used to cross-check them.

Each NAME.sql file computes the same result as the Spark query of that name,
over views named after the input tables, by a different route.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The DuckDB SQL for one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all queries that have DuckDB SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
