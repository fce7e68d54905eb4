"""Expected-result SQL for the reports, as plain text for DuckDB.

Each ``sql/<name>.sql`` file states what the report of the same name returns,
over views named after the stored tables.  Tests run it with DuckDB and
compare the result with the Spark report.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files("tillroll.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available_sql() -> list[str]:
    folder = resources.files("tillroll.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
