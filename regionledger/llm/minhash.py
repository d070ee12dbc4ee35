"""Near-duplicate documents by an inverted index over the coordinates of MinHash signatures.

A document is posted under each (coordinate, value) pair of its signature. Two
similar documents agree in most coordinates, so they also share one of the
rarest postings of either: only these prefixes are merged, and the long lists of
common values are skipped. Pairs that meet are kept if enough coordinates agree
and the full shingle sets confirm it. Groups of copies are joined through one
member each, not by comparing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionledger.llm.common import bucketed, share_package, stored
from regionledger.llm.components import components
from regionledger.llm.word_hashes import hashes, sequences, split
from regionledger.sources.tables import read_table

#: Coordinates of a signature, and how many of them must agree. Sets of similarity 0.8 miss this in one case of a million.
COORDINATES, AGREEING = 64, 36
#: The rarest postings of a document; two documents that agree in AGREEING coordinates share one of them.
PREFIX = COORDINATES - AGREEING + 1
#: Rounds in which a document is compared with one member of a group, before the pairs that are left are all compared.
STARS = 2
#: Documents of a list that are compared with each other at once.
BLOCK = 1000
_FACTORS = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Numbers of the distinct shingles of a text in lower case (A to Z); a shorter text is one shingle."""
    numbers = hashes(split(text and text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
    return np.unique(sequences(numbers, min(size, len(numbers)))) if len(numbers) else np.empty(0, np.uint64)


def signature(numbers: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for start in range(0, len(numbers), 4096):
        part = numbers[start : start + 4096, None] * _FACTORS
        part ^= part >> np.uint64(31)
        np.minimum(lowest, ((part * _FACTORS) >> np.uint64(32)).min(axis=0), out=lowest)
    return lowest.astype(np.int64)


def sketch(docs: DataFrame, key: str, text: str, size: int, with_shingles: bool = False) -> DataFrame:
    """Per row: id, n (shingles), content (equal for equal sets, null for empty ones), signature and, if asked for, shingles."""
    share_package(docs.sparkSession)
    fields = "id bigint, n bigint, content binary, signature array<bigint>" + ", shingles array<bigint>" * with_shingles

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingles(value.as_py(), size) for value in part.column(1)]
                # two sums over the set tell it apart from others, in whatever order its shingles come
                content = [np.array([s.sum(), (s * (s >> np.uint64(7))).sum()]).tobytes() if len(s) else None for s in sets]
                columns = {"id": part.column(0), "n": [len(s) for s in sets], "content": pa.array(content, pa.binary())}
                columns["signature"] = pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
                if with_shingles:
                    columns["shingles"] = pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(sketched, fields)


def postings(sketches: DataFrame) -> DataFrame:
    """(posting, id) of the prefixes of all signatures, without values that only one document has."""
    value = F.transform("signature", lambda x, i: x + i * F.lit(1 << 32))
    every = sketches.select("id", F.explode(value).alias("posting"))
    shared = every.groupBy("posting").agg(F.count("*").alias("documents")).where("documents > 1")
    own = W.partitionBy("id")
    unshared = COORDINATES - F.count("*").over(own)
    rank = F.row_number().over(own.orderBy("documents", "posting"))
    return every.join(shared, "posting").withColumn("rank", rank + unshared).where(F.col("rank") <= PREFIX).select("posting", "id")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree enough and whose sets have the similarity asked for."""
    side = lambda name, *fields: sets.select(F.col("id").alias(name), F.struct(*fields).alias(f"of_{name}"))
    signed = pairs.join(side("a", "n", "signature"), "a").join(side("b", "n", "signature"), "b")
    agree = F.zip_with("of_a.signature", "of_b.signature", lambda x, y: (x == y).cast("int"))
    lengths = 100 * F.least("of_a.n", "of_b.n") >= percent * F.greatest("of_a.n", "of_b.n")
    met = signed.where(lengths & (F.aggregate(agree, F.lit(0), lambda s, x: s + x) >= AGREEING)).select("a", "b")
    joined = met.join(side("a", "n", "shingles"), "a").join(side("b", "n", "shingles"), "b")
    common = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
    return joined.where((100 + percent) * common >= percent * (F.col("of_a.n") + F.col("of_b.n"))).select("a", "b")


def mixed(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists whose members aren't all in one component yet: posting, id, component and ``top``, the largest one."""
    named = lists.select("posting", "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = named.groupBy("posting", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("posting").agg(
        F.max(F.struct("n", (-F.col("component")).alias("first"))).alias("top"), F.count("*").alias("parts")
    )
    return named.join(largest.where("parts > 1").select("posting", (-F.col("top.first")).alias("top")), "posting")


def stars(lists: DataFrame, turn: int) -> DataFrame:
    """One pair (a, b) for each member outside its list's largest component, with a member of that component.

    The first turn compares with the smallest id, often the original of the others; later ones take any.
    """
    chosen = F.min(F.struct((F.xxhash64("id", F.lit(turn)) if turn else F.col("id")).alias("order"), "id"))
    centres = lists.where("component = top").groupBy("posting").agg(chosen.alias("centre"))
    outside = lists.where("component <> top").join(centres, "posting").groupBy("id").agg(F.min("centre").alias("centre"))
    return outside.select(F.col("centre.id").alias("a"), F.col("id").alias("b"))


def likely_pairs(members: pd.DataFrame, crossing: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of two members that share a list but no component, and agree in enough coordinates.

    Two documents may share several lists; they are a pair only in that of the first coordinate their prefixes share.
    """
    posting, component, block, prefix = (members[c].to_numpy() for c in ("posting", "component", "block", "prefix"))
    coordinates = np.stack(members["coordinates"])
    own = (prefix[:, None] >> np.arange(COORDINATES) & 1).astype(bool)
    open_pairs = (posting[:, None] == posting) & (component[:, None] != component)
    if crossing:
        open_pairs &= block[:, None] != block
    left, right = np.nonzero(np.triu(open_pairs))
    for start in range(0, len(left), 50_000):
        a, b = left[start : start + 50_000], right[start : start + 50_000]
        agree = coordinates[a] == coordinates[b]
        here = (agree & own[a] & own[b]).argmax(axis=1) == posting[a] >> 32
        likely = here & (agree.sum(axis=1) >= AGREEING)
        yield a[likely], b[likely]


def across(lists: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar pairs (a, b) among all those that share a list but no component.

    Lists are compared in blocks inside the tasks, small lists some at a time, so pairs that differ are never rows. A
    first pass looks at signatures alone; shingles follow only for the members that have a likely partner in their list.
    """
    sizes = lists.groupBy("posting").agg(F.count("*").alias("members"))
    gathered = max((lists.count()) // BLOCK, 1)
    dealt = lists.join(sizes, "posting").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    place = F.when(F.col("blocks") > 1, F.col("posting")).otherwise(F.pmod(F.xxhash64("posting"), F.lit(gathered)))
    dealt = dealt.withColumns({"place": place, "block": F.pmod(F.xxhash64("id"), "blocks")})
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    one, two = F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    rows = paired.select("id", "posting", "component", "block", "place", one, two)
    # whole values, moved into the range of an int: shorter ones can agree by chance, which would hide a shared list
    coordinates = F.transform("signature", lambda x: (x - (1 << 31)).cast("int")).alias("coordinates")
    rows = rows.join(prefixes, "id").join(sets.select("id", coordinates), "id")

    def promising(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        partnered = np.zeros(len(members), bool)
        for a, b in likely_pairs(members, key[1] != key[2]):
            partnered[a] = partnered[b] = True
        return members[partnered]

    def alike(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        sets_of = [frozenset(numbers.tolist()) for numbers in members["shingles"]]
        found = []
        for a, b in likely_pairs(members, key[1] != key[2]):
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if (100 + percent) * len(sets_of[i] & sets_of[j]) >= percent * (len(sets_of[i]) + len(sets_of[j])):
                    found.append((i, j))
        pairs = members["id"].to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
        return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})

    place = ("place", "one", "two")
    partnered = rows.groupBy(*place).applyInPandas(promising, rows.schema)
    return partnered.join(sets.select("id", "shingles"), "id").groupBy(*place).applyInPandas(alike, "a bigint, b bigint").distinct()


def linked(lists: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the documents that similar sets link, among those that share a list."""
    links = stored(lists.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), "links")
    labels = components(links)
    for turn in range(STARS):
        lists = stored(mixed(lists, labels), "mixed-lists")
        links = links.union(stored(confirm(stars(lists, turn), sets, percent), "links"))
        labels = components(links)
    lists = stored(mixed(lists, labels), "mixed-lists")
    return components(links.union(stored(across(lists, prefixes, sets, percent), "links")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n, component): each row's number of distinct shingles of ``size`` words, and the smallest id it is linked to.

    Documents are linked, directly or through others, if their shingle sets overlap by ``percent`` of their union.
    Documents without words, and rows without an id, are linked with nothing. Rows with the same id get a row each.
    """
    sketches = stored(sketch(docs, key, text, size), "sketches")
    equal = sketches.where("content IS NOT NULL AND id IS NOT NULL").groupBy("content")
    # one member stands for all documents with the same set
    first = stored(equal.agg(F.min(F.struct("id", "signature")).alias("first")).select("content", "first.*"), "sets")
    lists = stored(postings(first), "postings")
    prefixes = lists.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftright(posting, 32) AS int))")).alias("prefix"))
    members = lists.select("id").distinct()
    whole = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).join(members, "id", "left_semi")
    with bucketed(whole, "id", lambda rows: sketch(rows, "id", "text", size, with_shingles=True), "shingles") as sets:
        labels = linked(lists, prefixes, sets, percent)

    named = first.select("content", "id").join(labels, "id", "left")
    named = named.select("content", F.coalesce("component", "id").alias("component"))
    return sketches.join(named, "content", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates in ``documents`` by shingles of two words; the first document of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), size=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
