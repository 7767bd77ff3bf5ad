"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each file is named after the job it describes and runs over views named like
the stored tables. Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
