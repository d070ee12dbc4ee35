"""Removing passages that an earlier document already has.

A passage is a window of WINDOW words. Each window names its smallest hash of a
few neighbouring words as its anchor, so equal windows have equal anchors, and
only text around anchors that several documents share needs a closer look. That
text is dealt out by anchor into shards. Every shard builds a compressed full-text
index of its distinct stretches of text and streams them through it, which finds
each window's other places and the first document among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.llm.common import share_package, stored
from regionledger.llm.fm_index import Index
from regionledger.llm.word_hashes import hashes, sequences, split
from regionledger.sources.tables import read_table

WINDOW, ANCHOR_WORDS = 13, 4
#: Text around an anchor is looked at together with all text that shares the same first document. Anchors in more
#: documents than this stand alone, so that no large group of copies meets in one shard.
TOGETHER = 50
#: Words in an index at once; a group of one anchor or first document is never divided.
INDEXED = 1_000_000


def anchors(numbers: np.ndarray) -> np.ndarray:
    """The anchor of each window of a document's word numbers."""
    low = sequences(numbers, ANCHOR_WORDS).view(np.int64)
    rest = WINDOW - ANCHOR_WORDS + 1
    if len(low) < rest:
        return np.empty(0, np.int64)
    span = 1
    while span * 2 <= rest:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - (rest - span)], low[rest - span :])


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        found = [np.unique(anchors(hashes(split(text.as_py())))) for text in batch.column(1)]
        yield pa.RecordBatch.from_pydict({"anchor": np.concatenate([np.empty(0, np.int64), *found]), "id": np.repeat(ids, list(map(len, found)))})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of anchor and id, those whose anchor several documents have, with the group that looks at them.

    No more than TOGETHER rows of an anchor wait at a time; once there are more, all others pass through.
    """
    anchors, ids = np.empty(0, np.int64), np.empty(0, np.int64)
    large = None  # an anchor known to be in more documents than TOGETHER, of which more rows may come

    def results(group: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": ids[shared], "anchor": anchors[shared], "group": group[shared]})

    for batch in batches:
        anchors = np.concatenate([anchors, batch.column(0).to_numpy(zero_copy_only=False)])
        ids = np.concatenate([ids, batch.column(1).to_numpy(zero_copy_only=False)])
        first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        size = np.diff(first, append=len(anchors))
        owner, last = ids[first], ids[first + size - 1]
        alone = size > TOGETHER
        if len(first) and large is not None and anchors[0] == large:
            alone[0] = True
        end = len(anchors)
        if len(first):
            large = anchors[-1] if alone[-1] else None
            end = end if alone[-1] else int(first[-1])
        group = np.repeat(np.where(alone, anchors[first], owner), size)
        shared = np.repeat((owner < last) | alone, size)
        shared[end:] = False
        yield results(group, shared)
        anchors, ids = anchors[end:], ids[end:]
    if len(ids) and ids[0] < ids[-1]:
        yield results(np.full(len(ids), ids[0]), np.ones(len(ids), bool))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents into stretches of windows that go to the same group."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, shared in zip(*(batch.column(name) for name in ("id", "text", "shared")), strict=True):
            numbers = hashes(split(text.as_py()))
            own = anchors(numbers)
            known = shared.values.field("anchor").to_numpy()
            group = shared.values.field("group").to_numpy()
            order = np.argsort(known)
            at = np.minimum(np.searchsorted(known, own, sorter=order), len(known) - 1)
            same = known[order[at]] == own
            groups = np.where(same, group[order[at]], 0)
            cuts = np.flatnonzero(np.diff(groups) | np.diff(same)) + 1
            words = numbers.astype("<u4").tobytes()
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(own)], strict=True):
                if b > a and same[a]:
                    rows.append((doc.as_py(), a, b - a, int(groups[a]), words[4 * a : 4 * (b + WINDOW - 1)]))
        ids, starts, counts, groups, words = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in (ids, starts, counts, groups)), pa.array(words, pa.binary())],
            ["id", "start", "windows", "group", "words"],
        )


def _spans(flags: np.ndarray) -> list[dict[str, int]]:
    """Stretches of true flags as start and number."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [{"start": a, "windows": b - a} for a, b in edges.reshape(-1, 2).tolist()]


def search(words: list[bytes], first: np.ndarray) -> list[list[dict[str, int]]]:
    """Per stretch of text, its windows that also lie in a stretch with a smaller first document."""
    numbers = np.frombuffer(b"".join(word + bytes(4) for word in words), "<u4")
    lengths = np.array([len(word) // 4 + 1 for word in words])
    ends = np.cumsum(lengths) - 1
    inside = np.ones(len(numbers), bool)
    inside[ends] = False
    _, symbols = np.unique(numbers[inside], return_inverse=True)
    text = np.zeros(len(numbers), np.int64)
    text[inside] = symbols + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    index = Index(text, int(text.max()) + 1, WINDOW)
    begin, low, high = index.repeats(text, WINDOW)
    flags = np.zeros(len(text) + 1, bool)
    if len(begin):
        places, which = np.unique(low, return_index=True)
        documents = np.append(first[owner[index.suffixes]], np.iinfo(np.int64).max)
        earliest = np.minimum.reduceat(documents, np.stack([places, high[which]], axis=1).ravel())[::2]
        flags[begin] = earliest[np.searchsorted(places, low)] < first[owner[begin]]
    return [_spans(flags[end - length + 1 : end]) for end, length in zip(ends, lengths, strict=True)]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search the shard's stretches, which come in order of their groups."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("windows", pa.int64())]))

    def results(rows: pa.Table) -> pa.RecordBatch:
        found = search(rows["words"].to_pylist(), rows["first"].to_numpy())
        columns = [rows["group"].combine_chunks(), rows["content"].combine_chunks(), rows["first"].combine_chunks()]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found, span)], ["group", "content", "first", "earlier"])

    waiting, size = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        waiting = pa.concat_tables([waiting, new]) if waiting else new
        size += new["words"].nbytes // 4
        if size >= INDEXED:
            groups = waiting["group"].to_numpy()
            complete = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
            if complete:
                yield results(waiting.slice(0, complete))
                waiting = waiting.slice(complete)
                size = waiting["words"].nbytes // 4
    if waiting:
        yield results(waiting)


def repeated_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, start, windows): stretches of windows that some document with a smaller id has too, by their first word."""
    share_package(docs.sparkSession)
    known = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    found = known.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(_anchored, "anchor bigint, id bigint")
    ordered = found.repartition("anchor").sortWithinPartitions("anchor", "id")
    shared = ordered.mapInArrow(_shared, "id bigint, anchor bigint, group bigint")
    own = shared.groupBy("id").agg(F.collect_list(F.struct("anchor", "group")).alias("shared"))
    stretches = known.join(own, "id").mapInArrow(
        _stretches, "id bigint, start bigint, windows bigint, group bigint, words binary"
    )
    stretches = stored(stretches.withColumn("content", F.xxhash64("words")), "stretches")
    distinct = stretches.groupBy("group", "content", "words").agg(F.min("id").alias("first"))
    sharded = distinct.repartition("group").sortWithinPartitions("group")
    searched = sharded.mapInArrow(
        _searched, "group bigint, content bigint, first bigint, earlier array<struct<start:bigint,windows:bigint>>"
    )
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("windows")))
    spans = F.when(F.col("id") > F.col("first"), whole).otherwise(F.col("earlier"))
    met = stretches.drop("words").join(searched, ["group", "content"]).select("id", "start", F.explode(spans).alias("span"))
    return met.select("id", (F.col("start") + F.col("span.start")).alias("start"), F.col("span.windows").alias("windows"))


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            rows = []
            for value, own in zip(texts, repeats, strict=True):
                words = split(value.as_py())
                kept = words
                if own.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    starts = own.values.field("start").to_numpy()
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + own.values.field("windows").to_numpy() + WINDOW - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            counts, removed, left = zip(*rows, strict=True) if rows else ((), (), ())
            arrays = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(arrays, ["n_words", "n_removed", "kept"])

    return cleaned(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add (or replace) n_words, n_removed and ``kept``, the words that no earlier document's passage covers, joined by a space.

    Earlier means a smaller id. Windows are judged on the texts as they came, so a passage that several documents
    share stays in the first of them. Null texts have no words; rows without an id lose nothing.
    """
    repeats = repeated_windows(docs, key, text).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("_spans"))
    joined = docs.join(repeats.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left")
    results = joined.withColumn("_result", _without(F.col(text), F.col("_spans")))
    added = {name: F.col(f"_result.{name}") for name in ("n_words", "n_removed", "kept")}
    return results.withColumns(added).drop("_id", "_spans", "_result")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, its words, those removed as repeats, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
