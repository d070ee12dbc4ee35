"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, by sign flips and fast Hadamard transforms, and
its largest coordinate with its sign is its hash. Vectors at a small angle share
it often. Each vector also visits the buckets of its second choices, and the
pairs that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.llm.common import share_package, stored
from regionledger.llm.components import components
from regionledger.sources.tables import read_table

#: Hash tables, rotations that make up one table's hash, and buckets that a vector visits in each table: the nearest,
#: and for each rotation the one of its second choice.
TABLES, ROTATIONS = 8, 2
PROBES = 1 + ROTATIONS
#: Vectors compared with each other at once. Larger buckets are dealt out as pairs of blocks.
BLOCK = 1000
LIKENESS = 0.95


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; rows have a power of two coordinates."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        step *= 2
    return x / np.sqrt(x.shape[1])


def buckets(x: np.ndarray) -> np.ndarray:
    """Numbers of the TABLES x PROBES buckets that each row visits. Vectors of different lengths share none."""
    length = x.shape[1]
    width = 1 << max(length - 1, 0).bit_length()
    x = np.pad(x, ((0, 0), (0, width - length)))
    random, visited = np.random.default_rng(width), []
    for table in range(TABLES):
        choices = []
        for _ in range(ROTATIONS):
            turned = x
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            both = np.concatenate([turned, -turned], axis=1)
            first = both.argmax(axis=1)
            both[np.arange(len(x)), first] = -np.inf
            choices.append((first, both.argmax(axis=1)))
        for probe in range(PROBES):
            code = np.full(len(x), length * TABLES + table)
            for rotation, (first, second) in enumerate(choices):
                code = code * 2 * width + (second if probe == rotation + 1 else first)
            visited.append(code)
    return np.stack(visited, axis=1)


def hashed(vectors: DataFrame) -> DataFrame:
    """Add ``buckets`` to rows of id, copies and vector."""

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("vector").to_pylist()
            codes: list = [None] * len(x)
            lengths = np.array([len(v) for v in x])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for row, own in zip(rows, buckets(np.array([x[i] for i in rows])), strict=True):
                    codes[row] = own
            yield batch.append_column("buckets", pa.array(codes, pa.list_(pa.int64())))

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(visited, f"id bigint, copies bigint, vector {kind}, buckets array<bigint>")


def directions(vectors: list[np.ndarray]) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, shorter ones filled up with zeros."""
    lengths = np.array([len(v) for v in vectors])
    x = np.zeros((len(vectors), lengths.max()))
    x[np.arange(x.shape[1]) < lengths[:, None]] = np.concatenate(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(likeness: float):
    """For some buckets, or two blocks of one: per vector, the copies it is linked to and the smallest id it reaches."""

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, one, other = key
        rows = rows.sort_values("id")
        x, codes = directions(rows.vector.to_list()), np.array(rows.buckets.to_list())
        ids, copies, block, bucket = (rows[name].to_numpy() for name in ("id", "copies", "block", "bucket"))
        near = (x @ x.T >= likeness) & (bucket[:, None] == bucket)
        np.fill_diagonal(near, False)
        if one != other:  # pairs within a block have their own group
            near &= block[:, None] != block
        near &= bucket[:, None] == _first_common(near, codes)
        label = np.arange(len(ids))
        while True:
            lower = np.minimum(label, np.where(near, label, len(ids)).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        found = near.any(axis=1)
        return pd.DataFrame({"id": ids, "links": near @ copies, "low": ids[label]})[found]

    return linked


def _first_common(near: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Smallest bucket that two near vectors both visit, so that each pair counts in one bucket only."""
    first = np.full(near.shape, np.iinfo(np.int64).max)
    a, b = np.nonzero(near)
    for start in range(0, len(a), 50_000):
        i, j = a[start : start + 50_000], b[start : start + 50_000]
        lowest = np.full(len(i), np.iinfo(np.int64).max)
        for table in range(0, codes.shape[1], PROBES):
            own, theirs = codes[i, table : table + PROBES], codes[j, table : table + PROBES]
            shared = (own[:, :, None] == theirs[:, None, :]).any(axis=2)
            lowest = np.minimum(lowest, np.where(shared, own, np.iinfo(np.int64).max).min(axis=1))
        first[i, j] = lowest
    return first


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", likeness: float = LIKENESS) -> DataFrame:
    """(id, links, component) of every row: how many others are linked to it, and the smallest id it can reach.

    Two vectors are linked if they meet in a bucket and their cosine is at least ``likeness``. Vectors that are null,
    empty or zero, or have a null or non-finite component, are linked with nothing, and so are rows without an id.
    Vectors of different lengths are never linked. Single precision stays as it is until vectors are compared in double.
    Equal vectors are hashed and compared once for all their copies.
    """
    share_package(rows.sparkSession)
    norm = F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    single = rows.schema[vector].dataType.simpleString() == "array<float>"
    values = F.col(vector) if single else F.col(vector).cast("array<double>")
    given = rows.select(F.col(key).cast("bigint").alias("id"), values.alias("vector"))
    usable = (norm > 0) & (norm < float("inf")) & F.col("id").isNotNull()  # nulls give null, NaN is above infinity
    distinct = given.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    indexed = stored(hashed(distinct.select("id", "copies", "vector")), "hashed-vectors")

    visits = indexed.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    sizes = visits.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # small buckets are compared some at a time, about a block of vectors in all
    gathered = max((sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK, 1)
    dealt = visits.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    place = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(gathered)))
    dealt = dealt.withColumns({"place": place, "block": F.pmod(F.xxhash64("id"), "blocks")})
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    paired = dealt.select("id", "bucket", "place", "block", other.alias("other"))
    one, two = F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    met = paired.select("id", "bucket", "place", "block", one, two).join(indexed, "id").groupBy("place", "one", "two")
    links = stored(met.applyInPandas(compare(likeness), "id bigint, links bigint, low bigint"), "vector-links")

    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counted, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    marked = given.withColumn("vector", F.when(usable, F.col("vector")))
    return marked.join(found, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicates in ``embeddings``; the first vector of each group is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
