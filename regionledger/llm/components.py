"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionledger.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b): the smallest id that can be reached from it.

    Every round merges each id into its smallest neighbour and keeps the links between what is left, so the number of
    rounds grows with the logarithm of the longest chain. Null ids and links from an id to itself are ignored.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = stored(links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = stored(both.groupBy("a").agg(F.min("b").alias("low")).where("low < a").select(F.col("a").alias("id"), "low"), "merged")
        for end in ("a", "b"):
            moved = merged.withColumnRenamed("id", end)
            links = links.join(moved, end, "left").withColumn(end, F.coalesce("low", end)).drop("low")
        links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
        followed = labels.join(merged.withColumnRenamed("id", "component"), "component", "left")
        labels = stored(followed.select("id", F.coalesce("low", "component").alias("component")), "labels")
    return labels
