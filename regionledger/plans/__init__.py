"""Jobs: each reads the delivered tables, runs on Spark and returns a DataFrame.

``plans/sql/<query>.sql`` states in DuckDB SQL what each query returns, over
views named like the tables; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def query_sql_names() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
