"""Reference SQL for checking jobs against an independent engine.

Each ``sql/<name>.sql`` file states, in plain SQL over the capture tables
(registered as views under their table names), what the job of the same name
returns. The texts are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text for one job."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
