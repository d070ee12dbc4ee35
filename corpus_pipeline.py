"""From raw documents to packed training sequences: identify, filter, deduplicate and pack.

Every stage takes what the one before it kept, in the columns of ``documents``,
and the last returns the packed pieces. ``run`` writes each stage's result to the
session's shared folder, so that a failed run repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.llm import language, minhash, packing, quality, substrings
from regionledger.llm.common import stored
from regionledger.sources.tables import read_table


def _columns(docs: DataFrame, results: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from the struct ``row`` of the results, some of them changed."""
    return results.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told, and name it where ``lang`` is null."""
    found = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), language.learn(docs)).alias("found"))
    known = found.where(F.col("found.lang") != language.UNDETERMINED)
    return _columns(docs, known, lang=F.coalesce("row.lang", "found.lang"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents within the limits of their language and source."""
    # the verdict depends on these alone, so repeated rows share it, and texts needn't be written again to find it
    row = F.struct("doc_id", "lang", "source", F.xxhash64("text"))
    measured = quality.measure(docs.select(row.alias("row"), "text", "lang", "source")).drop("text")
    rejected = quality.judge(measured).where("NOT kept").select("row")
    return docs.join(rejected, row == rejected["row"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    copies = minhash.near_duplicates(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of all documents but the first that has them. Texts without any stay as they are."""
    others = F.struct(*(name for name in docs.columns if name != "text"))
    results = substrings.remove_repeats(docs.select("doc_id", "text", others.alias("row")))
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept")).otherwise(F.col("text"))
    chars = F.when(cut, F.char_length("kept").cast("bigint")).otherwise(F.col("row.n_chars"))
    return _columns(docs, results, text=text, n_chars=chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack(docs, "doc_id", "text", packing.read_tokenizer())


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``.

    Documents without text have no language and go in the first stage. Repeated rows are documents of their own until
    the near-duplicates go. An empty table gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
