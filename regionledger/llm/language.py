"""Language identification by rank-order profiles of character n-grams.

A profile lists the n-grams of one to three letters of a language, or of a
document, from the most frequent on. A document is in the language whose profile
has its n-grams at the ranks nearest to the document's own: the sum of the
differences, with a fixed one for n-grams that the language's profile lacks, is
the out-of-place distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionledger.llm.common import share_package
from regionledger.llm.token_arrays import groups
from regionledger.sources.tables import read_table

#: N-grams per profile. It bounds what is gathered: languages times PROFILE rows.
PROFILE = 400
UNDETERMINED = "und"
#: Bits per letter of an n-gram's number; Unicode needs 21.
BITS = 21


def letters(text: str) -> np.ndarray:
    """Code points in lower case, with a 0 for every run of other characters, and one at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    distinct = np.flatnonzero(np.bincount(points)) if len(points) > 4096 else np.unique(points)
    kept = np.zeros(int(distinct[-1]) + 1, np.int64)
    of_letters = [point for point in distinct.tolist() if chr(point).isalpha()]
    kept[of_letters] = of_letters
    points = kept[points]
    return points[np.append(True, (points[1:] > 0) | (points[:-1] > 0))]


def profile(text: str) -> np.ndarray:
    """Numbers of the text's n-grams, most frequent first; of equally frequent ones, the smaller number first."""
    points = letters(text)
    if len(points) < 3:
        return np.empty(0, np.int64)
    one, two = points, points[:-1] << BITS | points[1:]
    three = two[:-1] << BITS | points[2:]
    grams, counts = np.unique(np.concatenate([one[one > 0], two, three]), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def count_ngrams(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """lang, gram and n, the number of times that documents of a language hold an n-gram."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.columns
            for name in langs.unique().to_pylist():
                for group in groups(text.as_py() for text in texts.filter(pc.equal(langs, name))):
                    points = letters("\n".join(group))
                    two = points[:-1] << BITS | points[1:]
                    three = two[:-1] << BITS | points[2:]
                    grams, counts = np.unique(np.concatenate([points[points > 0], two, three]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(grams), "gram": grams, "n": counts})

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    return known.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, dict[int, int]]:
    """Per language, the rank of each n-gram in its profile, from all the given documents."""
    share_package(docs.sparkSession)
    order = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = count_ngrams(docs, lang, text).withColumn("rank", F.row_number().over(order) - 1)
    profiles: dict[str, dict[int, int]] = {}
    for row in ranked.where(F.col("rank") < PROFILE).select("lang", "gram", "rank").collect():
        profiles.setdefault(row.lang, {})[row.gram] = row.rank
    return profiles


class Languages:
    """The learned profiles as one table: a row per n-gram that any language ranks, a column per language."""

    def __init__(self, profiles: dict[str, dict[int, int]]):
        self.names = sorted(profiles)
        self.grams = np.array(sorted(set().union(*profiles.values())), np.int64)
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), PROFILE, np.int64)
        for column, name in enumerate(self.names):
            places = np.searchsorted(self.grams, list(profiles[name]))
            self.ranks[places, column] = list(profiles[name].values())

    def identify(self, text: str) -> tuple[str, float]:
        """(language, score): the nearest profile, and how much nearer it is than the next one."""
        own = profile(text)
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        places = np.searchsorted(self.grams, own)
        places[places == len(self.grams)] = 0
        places[self.grams[places] != own] = len(self.grams)
        missing = self.ranks[places] == PROFILE
        apart = np.where(missing, PROFILE, np.abs(self.ranks[places] - np.arange(len(own))[:, None]))
        distances = apart.mean(axis=0) / PROFILE
        best, *others = np.argsort(distances, kind="stable")
        second = distances[others[0]] if others else 1.0
        return self.names[best], float(1 - distances[best] / second) if second else 0.0


def identify(texts: Column, profiles: dict[str, dict[int, int]]) -> Column:
    """(lang, score) of every whole text: a learned language, and a score from 0 to 1.

    Texts that are null or have no letter, and all texts if nothing was learned, are ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = Languages(profiles)
        for batch in batches:
            found = [languages.identify(text.as_py() or "") for text in batch]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identified(texts)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
