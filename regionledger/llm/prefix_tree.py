"""The tree of openings that conversations share, for computing each shared opening once.

Every opening of a conversation, its first turns up to some depth, is a digest. A
count-min sketch counts the digests of all conversations. Its estimates are never
too low, so an estimate of one proves that no other conversation begins like
this, and none can from there on: that tail needs no grouping. Only openings that
may be shared are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionledger.llm.common import share_package, stored
from regionledger.llm.word_hashes import split

#: The sketch has two rows of counters, each as long as a power of two that holds CELLS_EACH counters per turn, but no
#: longer than LONGEST. It is sent to every worker as one bit per counter, 16 MB at most. A corpus with more turns makes
#: it less selective, so that more openings are shuffled; the result stays exact.
CELLS_EACH, LONGEST = 8, 1 << 26
#: Counters that travel together while tasks' sketches are added up.
BLOCK = 1 << 16
#: An opening with more than a HOTTEST-th of all rows is joined by broadcast. There are fewer than HOTTEST of them.
HOTTEST = 1000
#: Conversation numbers joined into one piece of text at a time.
IDS_AT_ONCE = 1000

DIGEST_BYTES = 16


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's openings as joined digests, with the words of each last turn."""
    for batch in batches:
        openings, words = [], []
        for turns in batch.column(1):
            digest, joined, counts = b"", [], []
            for turn in turns.as_py() or ():
                role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                said = role.encode("utf-8", "surrogatepass")
                state = hashlib.blake2b(digest + len(said).to_bytes(8) + said, digest_size=DIGEST_BYTES)
                state.update(text.encode("utf-8", "surrogatepass"))
                digest = state.digest()
                joined.append(digest)
                counts.append(len(split(text)))
            openings.append(b"".join(joined))
            words.append(counts)
        columns = [batch.column(0), pa.array(openings, pa.binary()), pa.array(words, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "openings", "words"])


def cells(openings: bytes, length: int) -> np.ndarray:
    """The two counters of every digest, as positions in the sketch; the second row follows the first."""
    halves = np.frombuffer(openings, "<u8").reshape(-1, 2) & np.uint64(length - 1)
    return halves.astype(np.int64) + np.array([0, length])


def _counting(length: int) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * length, np.uint8)
        for batch in batches:
            found, times = np.unique(cells(b"".join(batch.column(0).to_pylist()), length), return_counts=True)
            counts[found] = np.minimum(counts[found] + times, 2)  # more than one is all that matters
        blocks = counts.reshape(-1, min(BLOCK, length))
        used = np.flatnonzero(blocks.any(axis=1))
        for block in used.tolist():
            yield pa.RecordBatch.from_pydict({"block": [block], "counts": [blocks[block].tobytes()]})

    return counted


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' counters; what is left is one bit for each, set where it counted more than one."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            new = np.frombuffer(counts, np.uint8)
            sums[block] = np.minimum(sums[block] + new, 2) if block in sums else new
    for block, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"block": [block], "several": [np.packbits(counts > 1, bitorder="little").tobytes()]})


def sketch(paths: DataFrame) -> tuple[int, bytes]:
    """The length of the sketch's rows, and a bit per counter that tells whether it counted more than one opening."""
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    length = min(1 << max(int(turns * CELLS_EACH).bit_length(), 10), LONGEST)
    parts = paths.select("openings").mapInArrow(_counting(length), "block bigint, counts binary")
    added = parts.repartition("block").mapInArrow(_added, "block bigint, several binary")
    block_bytes = min(BLOCK, length) // 8
    several = bytearray(2 * length // 8)
    for row in added.collect():
        several[row.block * block_bytes : (row.block + 1) * block_bytes] = row.several
    return length, bytes(several)


def _screened(length: int, several: Callable[[], bytes]) -> Callable:
    """Keep the openings that others may share, from the empty one on; of the rest, only the number of turns."""

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(several(), np.uint8)
        for batch in batches:
            size, nodes, before, kept = [], [], [], [0]
            for openings, words in zip(batch.column("openings").to_pylist(), batch.column("words").to_pylist(), strict=True):
                at = cells(openings, length)
                shared = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
                n = len(words) if shared.all() else int(np.argmin(shared))
                size.append(len(words))
                nodes += [b"", *(openings[i : i + DIGEST_BYTES] for i in range(0, n * DIGEST_BYTES, DIGEST_BYTES))]
                before += [0, *np.cumsum(words[:n], dtype=np.int64).tolist()]
                kept.append(len(nodes))
            pairs = pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(before, pa.int64())], ["node", "words"])
            shared = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), shared], ["id", "size", "shared"])

    return screened


def _exact_groups(members: DataFrame) -> DataFrame:
    """Each member row (node, id, depth, size) of a shared opening with its group: first id, number, and how many end there."""
    counted = members.groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.count_if(F.col("size") == F.col("depth")).alias("ended")
    )
    groups = stored(counted.where("n > 1 OR node = X''"), "openings")
    rows = groups.agg(F.sum("n")).first()[0] or 0
    hot = groups.where(F.col("n") * HOTTEST > rows)
    elsewhere = members.join(F.broadcast(hot.select("node")), "node", "left_anti")
    return members.join(F.broadcast(hot), "node").unionByName(elsewhere.join(groups.where(F.col("n") * HOTTEST <= rows), "node"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring rows of one node."""
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows, start = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or nodes[i] != nodes[start] or i - start == IDS_AT_ONCE:
                rows.append({"node": nodes[start], "id": ids[start], "text": ",".join(map(str, ids[start:i]))})
                start = i
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"node": pa.binary(), "id": pa.int64(), "text": pa.string()}))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its pieces, which come in order."""
    node, state = None, None
    result = lambda: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        for own, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if own != node:
                if state:
                    yield result()
                node, state = own, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
    if state:
        yield result()


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the ids that end at a node, in order; only joined pieces of a large group meet in a task."""
    pieces = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(_pieces, "node binary, id bigint, text string")
    return pieces.repartition("node").sortWithinPartitions("node", "id").mapInArrow(_hashed, "node binary, ends_sha256 string")


def shared_openings(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` is an array of role and text. An opening is named by ``conv_id``, the smallest conversation that begins
    with it, and its ``depth`` in turns; ``parent_conv_id`` is that of the opening one turn shorter, null for the
    empty one. ``n_convs`` conversations begin with it, ``n_children`` openings are one turn longer, and ``n_leaves``
    openings from it on have no longer one. ``saved_tokens`` are the words that need not be computed again if it and
    all longer ones are computed once. ``ends_sha256`` digests the ids of the conversations that are no longer, joined
    by commas in numeric order.

    Null turns, roles and texts are empty, and a conversation without turns has the empty opening only. Rows without
    an id are left out. Of several rows with one id, one counts. Without conversations there are no openings.
    """
    spark = conversations.sparkSession
    share_package(spark)
    given = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(turns).alias("turns"))
    digested = given.mapInArrow(_digested, "id bigint, openings binary, words array<bigint>")
    one_each = digested.groupBy("id").agg(F.min(F.struct("openings", "words")).alias("path"))
    paths = stored(one_each.select("id", "path.*"), "conversation-paths")

    length, several = sketch(paths)
    sent = spark.sparkContext.broadcast(several)
    screened = paths.mapInArrow(
        _screened(length, lambda: sent.value), "id bigint, size bigint, shared array<struct<node:binary,words:bigint>>"
    )
    members = stored(screened, "shared-openings").select("id", "size", F.posexplode("shared").alias("depth", "p"))
    grouped = _exact_groups(members.select("id", "size", "depth", "p.*"))
    path = F.sort_array(F.collect_list(F.struct("depth", "node", "words", "first", "n", "ended")))
    followed = stored(_with_roles(grouped.groupBy("id", "size").agg(path.alias("path"))), "followed-openings")
    shared = _shared_nodes(followed)
    ends = followed.where("size < size(path)").select(F.col("path")[F.col("size").cast("int")]["node"].alias("node"), "id")
    nothing = F.sha2(F.lit(b""), 256)
    shared = shared.where("n_convs > 1").join(_end_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return shared.drop("node").unionByName(_tails(followed, nothing))


def _with_roles(paths: DataFrame) -> DataFrame:
    """Add what a conversation adds to each opening on its path.

    From depth ``own`` on, it is the first with its opening. ``again`` are the words before that, which an earlier one
    has too. It is a ``leaf`` if it is the first with its whole text and nobody goes on from there.
    """
    own = F.size(F.filter("path", lambda p: p["first"] < F.col("id")))
    last = F.get("path", F.col("size").cast("int"))
    return paths.withColumn("own", own).withColumns(
        {
            "again": F.coalesce(F.get("path", F.col("own") - 1)["words"], F.lit(0)),
            "leaf": (F.col("own") <= F.col("size")) & F.coalesce(last["n"] == last["ended"], F.lit(True)),
        }
    )


def _shared_nodes(followed: DataFrame) -> DataFrame:
    """Each opening on the paths, with sums over the conversations that begin with it."""
    step = F.struct(
        F.col("p"),
        F.get("path", F.col("depth") - 1)["first"].alias("parent"),
        F.coalesce(F.get("path", F.col("depth") - 1)["words"], F.lit(0)).alias("before"),
    )
    rows = followed.select("*", F.posexplode("path").alias("depth", "p")).withColumn("step", step)
    child = (F.col("own") <= F.col("depth") + 1) & (F.col("depth") < F.col("size"))
    saved = F.when(F.col("own") > F.col("depth"), F.col("again") - F.col("step.before")).otherwise(0)
    return rows.groupBy("p.node").agg(
        F.first("p.first").alias("conv_id"),
        F.first("depth").cast("bigint").alias("depth"),
        F.first("step.parent").alias("parent_conv_id"),
        F.first("p.n").alias("n_convs"),
        F.count_if(child).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"),
    )


def _tails(followed: DataFrame, nothing: Column) -> DataFrame:
    """The openings that only one conversation has, made from its length alone."""
    alone = F.filter("path", lambda p: p["n"] > 1)
    rows = followed.withColumn("from", F.size(alone).cast("bigint")).where(F.col("from") <= F.col("size"))
    rows = rows.select("*", F.explode(F.sequence("from", "size")).alias("at"))
    one, ends = F.lit(1).cast("bigint"), F.col("at") == F.col("size")
    parent = F.when(F.col("at") == 0, None).when(F.col("at") == F.col("from"), F.get("path", F.col("from").cast("int") - 1)["first"])
    return rows.select(
        F.col("id").alias("conv_id"),
        F.col("at").alias("depth"),
        parent.otherwise(F.col("id")).alias("parent_conv_id"),
        one.alias("n_convs"),
        F.when(ends, 0).otherwise(1).cast("bigint").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
        F.when(ends, F.sha2(F.col("id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
