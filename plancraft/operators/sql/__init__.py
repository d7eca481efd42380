"""Reference SQL (DuckDB dialect) stating the expected result of a query.

Each ``<query>.sql`` file reads the planning tables registered as views under
their own names. The tests run it next to the Spark job on small inputs and
compare the two results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
