"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file is named for the report it describes and reads the raw telemetry
tables as views under their own names, with the reports' default parameters.
The test suite runs them on DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
