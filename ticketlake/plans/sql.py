"""Access to the reference SQL files kept beside the jobs.

Each ``<name>.sql`` in this folder states in plain SQL (DuckDB dialect, over the tables as views)
what the job of the same name returns; the test suite compares the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every job that has a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
