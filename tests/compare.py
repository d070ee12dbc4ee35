"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (
        f"spark {len(a)} rows, sql {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
        f"only sql: {sorted(sb - sa, key=repr)[:limit]}"
    )


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_EVAL_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def evaluates_python(df) -> bool:
    """True when the physical plan of ``df`` runs Python code per row or batch."""
    plan = plan_text(df)
    return any(node in plan for node in PYTHON_EVAL_NODES)
