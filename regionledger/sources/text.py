"""Comma-joined text folders: the datasets each job hands to the next.

A dataset is a folder of part files holding one record per line, fields
joined by commas with no header, quoting or padding.  Sorted outputs are
range-partitioned, so reading the part files in name order gives the rows in
order.  Writing replaces the target folder and nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import join_record


def write_records(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str] = ()) -> None:
    """Write ``columns`` as comma-joined lines, replacing ``path``.

    With ``order_by`` the output is globally sorted across part files.
    """
    lines = df.select(*columns) if not order_by else df.orderBy(*order_by).select(*columns)
    lines.select(join_record(*columns).alias("value")).write.mode("overwrite").text(path)


def plain_name(encoded: Column) -> Column:
    """A file's name as it is in its folder; Spark's metadata gives it the way URLs write it."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_own_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines split at line feeds only, so that a carriage return stays part of its line."""
    return spark.read.option("lineSep", "\n").text(path)


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read comma-joined lines back into string columns.

    The last column takes the rest of the line, so only the earlier columns
    must be free of commas (keys and amounts always are).
    """
    parts = F.split(F.col("value"), ",", len(columns))
    return read_own_text(spark, path).select(*[F.get(parts, i).alias(c) for i, c in enumerate(columns)])


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """``province STRING, total BIGINT`` from a totals text folder."""
    return read_records(spark, path, ["province", "total"]).select(
        "province", F.col("total").cast("long").alias("total")
    )


def read_tagged(spark: SparkSession, pattern: str, labels: Sequence[str]) -> DataFrame:
    """Read text folders through one wildcard, with each line's parent folder name.

    ``source`` is the immediate parent folder's name when it is one of
    ``labels``, else NULL; no other part of the path is looked at.
    """
    lines = read_own_text(spark, pattern).select("value", F.col("_metadata.file_path").alias("_path"))
    parent = F.element_at(F.split(F.col("_path"), "/"), -2)
    source = F.when(parent.isin(*labels), parent)
    return lines.select(source.alias("source"), "value")


def qualified(path: str) -> str:
    """A comparable absolute form of a local path or URI, ending in '/'."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        local = os.path.realpath(parsed.path if parsed.scheme else path)
        return "file://" + local.rstrip("/") + "/"
    return path.rstrip("/") + "/"


def refuse_overlap(outputs: Sequence[str], inputs: Sequence[str]) -> None:
    """Raise when an output folder contains an input or lies inside one."""
    for out in outputs:
        q_out = qualified(out)
        for inp in inputs:
            q_in = qualified(inp)
            if q_in.startswith(q_out) or q_out.startswith(q_in):
                raise ValueError(f"output path {out!r} overlaps input path {inp!r}")
