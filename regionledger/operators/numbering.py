"""Consecutive line numbers in sort order, computed without a single-task window.

A window ``row_number() OVER (ORDER BY k)`` moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row gets its
position inside its partition, and a small table of per-partition counts
(one row per partition and group, so its size is bounded by the partition
count) turns positions into global numbers.  The sorted, position-tagged rows
are checkpointed to the session's checkpoint folder, so both passes see the
same partitions even when tasks are retried.

Numbers are consecutive in any case; when the ordering key is unique within
each group (a province per source, a province per report) they are also
deterministic, otherwise tied rows take their numbers in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = (), name: str = "line_no"
) -> DataFrame:
    """Add ``name`` (INT, from 1) in ascending ``order_by`` within each ``within`` group.

    Strings order by their UTF-8 bytes, Spark's default collation.
    """
    keys = [*within, *order_by]
    tagged = (
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = tagged.groupBy("_part", *within).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_part", *within, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    # Without groups the run table has at most one row per partition, a bound
    # known in advance; with groups Spark chooses the join by its measured size.
    small_runs = runs if within else F.broadcast(runs)
    numbered = tagged.join(small_runs, ["_part", *within])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.withColumn(name, line_no).drop("_part", "_pos", "_first", "_before")
