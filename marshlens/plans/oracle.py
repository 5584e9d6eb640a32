"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` file is an independent statement of a query's result
over the monitoring tables registered as views under their own names.  The
test-suite runs them beside the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("marshlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(query: str) -> str:
    return (resources.files("marshlens.plans") / "sql" / f"{query}.sql").read_text()
