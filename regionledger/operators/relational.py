"""Relational operators: exact sums, source unions, pivots and lookups.

Aggregations are written so that Spark aggregates partially before the
shuffle: a hot province (a third of all rows, say) leaves each map task as a
single partial row, so no reducer ever receives a skewed group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionledger.functions import exact_sum, fits_long


def sum_by_key(
    df: DataFrame, key: str | Sequence[str], amount: str, total: str = "total", rows: str | None = None
) -> DataFrame:
    """``(key..., total BIGINT)``: exact integer sum per exact key.

    Partial sums never wrap; a total outside the BIGINT range fails the job
    naming the key (the guard is a filter, so it survives column pruning).
    With ``rows`` the row count per key is added under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [exact_sum(amount).alias(total)] + ([F.count(F.lit(1)).alias(rows)] if rows else [])
    summed = df.groupBy(*keys).agg(*aggs)
    key_text = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    guard = F.when(fits_long(total), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("total outside the 64-bit range for key: "), key_text))
    )
    extra = [rows] if rows else []
    return summed.where(guard).select(*keys, *extra, F.col(total).cast("long").alias(total))


def union_sources(frames: Mapping[str, DataFrame], label: str = "source") -> DataFrame:
    """``UNION ALL`` of same-shaped frames with a leading ``source`` label."""
    parts = [df.select(F.lit(name).alias(label), *df.columns) for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pivot_sources(
    long_df: DataFrame, key: str | Sequence[str], labels: Sequence[str], value: str = "total", label: str = "source"
) -> DataFrame:
    """One row per key with one column per label; values are placed, not added.

    Written as a conditional aggregate (one exchange) rather than ``pivot``.
    When a (key, label) pair repeats, the largest value is kept.
    """
    cols = [F.max(F.when(F.col(label) == F.lit(name), F.col(value))).alias(name) for name in labels]
    return long_df.groupBy(*([key] if isinstance(key, str) else key)).agg(*cols)


def last_per_key(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (the latest line wins)."""
    latest = F.max_by(F.struct(*values), F.col(order)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_latest." + v).alias(v) for v in values])


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Keep every row, failing the job on the first row where ``condition`` is false.

    The guard sits in a filter, so it runs even when no column of the row is
    used later (a ``count()`` still fails).
    """
    return df.where(F.when(condition, F.lit(True)).otherwise(F.raise_error(message)))


def complete(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
