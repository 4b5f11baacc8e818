"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result with its default parameters over views
named after the tables.  They are independent formulations (forward window
frames, plain DISTINCT, arg_max) used by the test-suite to check the Spark
jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
