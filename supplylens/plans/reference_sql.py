"""Reference SQL for DuckDB that states what a report returns.

Each file in ``sql/`` holds one query over the raw exports, registered as
views under their table names. The tests run it next to the Spark job and
compare the rows; the SQL is written from each report's definition, not from
the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL text for report ``name``."""
    return resources.files("supplylens.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files("supplylens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
