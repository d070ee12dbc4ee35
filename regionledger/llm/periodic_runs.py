"""Finding passages that repeat a few words over and over, and keeping one turn of each.

Words a period apart are equal throughout a run, so the text from its first word
and the text one period later begin alike. Suffixes that begin alike are united
in classes, those with the longest common beginning first. A class keeps its
positions in order, and two that become neighbours closer together than their
common beginning is long show a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionledger.llm.common import share_package
from regionledger.llm.token_arrays import groups
from regionledger.llm.word_hashes import split

#: A run has this many words at least, and its period fits into it this many times.
SHORTEST, TURNS = 6, 4


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """A number per word, equal only for equal words of one text; the last number ends the texts."""
    size = sum(map(len, texts))
    numbers = np.full(size + 1, size)
    start = 0
    for words in texts:
        end = start + len(words)
        numbers[start:end] = np.fromiter(map({}.setdefault, words, range(start, end)), np.int64, len(words))
        start = end
    return numbers


class Suffixes:
    """Ranks of all positions by their next 1, 2, 4, ... words, until no two are equal."""

    def __init__(self, numbers: np.ndarray):
        end = len(numbers) - 1
        counts = np.bincount(numbers)
        rank = (np.cumsum(counts) - counts)[numbers]
        shared = np.flatnonzero(counts[numbers] > 1)
        length = 1
        self.levels = [(length, rank)]
        self.repeated = np.empty(0, np.int64)
        while len(shared):
            key = rank[shared] * (end + 1) + rank[np.minimum(shared + length, end)]
            order = np.argsort(key, kind="stable")
            shared, key = shared[order], key[order]
            old = rank[shared]
            at = np.arange(len(shared))
            first = lambda values: np.maximum.accumulate(np.where(np.diff(values, prepend=-1) != 0, at, 0))
            rank = rank.copy()
            begin = first(key)
            rank[shared] = old + begin - first(old)
            length *= 2
            self.levels.append((length, rank))
            size = np.bincount(begin, minlength=len(begin))[begin]
            shared = shared[size > 1]
            if length * 2 > SHORTEST - 1 >= length:  # a run's beginning is shared by this many words at least
                self.repeated = shared
        self.repeated = self.repeated[np.argsort(rank[self.repeated])]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words follow alike at two positions of one text."""
        alike = np.zeros(len(a), np.int64)
        for length, rank in reversed(self.levels):
            alike += np.where(rank[a + alike] == rank[b + alike], length, 0)
        return alike


def find_runs(texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run, by words counted through all texts, in no certain order."""
    numbers = numbered(texts)
    suffixes = Suffixes(numbers)
    left, right = suffixes.repeated[:-1], suffixes.repeated[1:]
    alike = suffixes.common(left, right)
    longest_first = np.argsort(-alike, kind="stable")
    longest_first = longest_first[alike[longest_first] >= SHORTEST - 1]
    classes: dict[int, list[int]] = {}
    words = numbers.tolist()
    for a, b, common in zip(*(x[longest_first].tolist() for x in (left, right, alike)), strict=True):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, x) for x in small]
        for k, (x, at) in enumerate(zip(small, places, strict=True)):
            neighbours = []
            if at and (k == 0 or large[at - 1] > small[k - 1]):
                neighbours.append((large[at - 1], x))
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                neighbours.append((x, large[at]))
            for start, later in neighbours:
                period = later - start
                length = common + period
                if length >= max(SHORTEST, TURNS * period) and words[start - 1] != words[later - 1]:
                    yield start, length, period
        for x, at in zip(reversed(small), reversed(places), strict=True):
            large.insert(at, x)
            classes[x] = large


def collapse(texts: list[str]) -> list[tuple[int, list[dict[str, int]], bytes]]:
    """Per text: its number of words, its runs by start and period, and its words without the runs' later turns."""
    words = [split(text) for text in texts]
    ends = np.cumsum([len(own) for own in words])
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    for start, length, period in sorted(find_runs(words), key=lambda run: (run[0], run[2])):
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append({"start": start - int(ends[text]) + len(words[text]), "length": length, "period": period})
    results = []
    for own, runs in zip(words, found, strict=True):
        kept = own
        if runs:
            dropped = np.zeros(len(own), bool)
            for run in runs:
                dropped[run["start"] + run["period"] : run["start"] + run["length"]] = True
            kept = [own[i] for i in np.flatnonzero(~dropped)]
        results.append((len(own), runs, b" ".join(kept)))
    return results


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` for each row's whole text.

    A run is a stretch of words as long as it goes with its smallest period. It has at least SHORTEST words and TURNS
    periods. ``runs`` holds start (counted from 0), length and period, by start, then period. ``collapsed`` has the
    words, joined by a space, that no run contains after its first period. Null and empty texts have no words. Every
    row is searched by itself, so repeated rows stay; an empty table gives an empty result.
    """
    share_package(docs.sparkSession)
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    added = [("n_words", T.LongType()), ("runs", T.ArrayType(run)), ("collapsed", T.StringType())]
    arrow_run = pa.struct([(name, pa.int64()) for name in run.names])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in groups(value.as_py() for value in batch.column(1)):
                counts, runs, kept = zip(*collapse(group), strict=True)
                columns = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(arrow_run)), pa.array(kept, pa.binary()).cast(pa.string())]
                keys = batch.column(0).slice(done, len(group))
                done += len(group)
                yield pa.RecordBatch.from_arrays([keys, *columns], [key, "n_words", "runs", "collapsed"])

    schema = T.StructType([docs.schema[key], *(T.StructField(name, kind) for name, kind in added)])
    return docs.select(key, text).mapInArrow(collapsed, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of doc_id and text: its runs and what is left without them as digests, and its longest run."""
    found = collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period")))
    line = lambda r: F.concat(F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))
    longest = F.col("longest")
    return found.withColumn("longest", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        longest["length"].alias("length"),
        longest["period"].alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
