"""Quality rules whose limits come from the data: each language and source sets its own.

Every document is measured once. Per language and source, the measures are
summarised in quantile sketches: counts per bucket of a logarithmic scale, which
add up across tasks in any order and give every quantile within a known
relative error. Upper limits are read from the sketches, joined to the
documents of that language and source, and decide what is kept. The fewer
documents a source has, the more its limits follow those of its language.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionledger.llm.common import bound, stored, total, words
from regionledger.sources.tables import read_table

#: Words per window when looking for repetition inside a document.
REPEAT_WINDOW = 5
#: Documents under so many words, or with a larger percentage of repeated words, always fail.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

#: Sketch buckets: values under FINEST are bucket 0, then each bucket's upper end is GROWTH times the one before.
FINEST, GROWTH = 0.001, 1.02
#: A limit lies FENCE spreads above the upper quartile. The spread is the distance from the median to a rule's own upper
#: quantile. Most documents have no symbols or repeated lines at all; there it is what so many of them make in the
#: group's median document, so that a few in a short text are no reason to reject it.
FENCE = 5.0
SPREADS = {
    "symbol_ratio": ("high", 15, "word_chars"),
    "dup_line_ratio": ("high", 1, "n_lines"),
    "word_length": ("top", 0, "n_words"),
}
#: The quantiles that limits are made of.
QUANTILES = {"median": 0.5, "high": 0.75, "top": 0.9}
#: A source's limits are averaged with those of its language, which count for so many documents.
SHARED = 50


def _repeated_words(tokens: Column) -> Column:
    """Words covered by a window of REPEAT_WINDOW words that the document holds at least twice."""
    n = REPEAT_WINDOW

    def window_hashes(word_hashes: Column) -> Column:
        starts = F.slice(word_hashes, F.lit(1), F.greatest(F.size(word_hashes) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(word_hashes, i + k) for k in range(1, n))))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda e, k: F.coalesce(e["h"] == F.get(ordered, k)["h"], F.lit(False))
        twice = F.filter(ordered, lambda e, k: same(e, k - 1) | same(e, k + 1))
        return F.sort_array(F.transform(twice, lambda e: e["i"]))

    def covered(starts: Column) -> Column:
        gap = lambda x, k: F.coalesce(F.get(starts, k + 1) - x, F.lit(n))
        return total(F.transform(starts, lambda x, k: F.least(gap(x, k), F.lit(n))))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bound(bound(ordered, repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeats)

    return bound(bound(F.transform(tokens, lambda w: F.xxhash64(w)), window_hashes), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``measures``: counts of words, symbols and repetition in each whole text.

    A null or empty text is one without words. Every row is measured by itself, so repeated rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    by_words = bound(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_lines = bound(
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).alias("n_distinct")),
    )
    return docs.withColumn(
        "measures",
        bound(
            F.struct(
                by_words.alias("w"),
                by_lines.alias("l"),
                F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            ),
            lambda m: F.struct(
                m["w"]["n_words"].alias("n_words"),
                m["w"]["word_chars"].alias("word_chars"),
                m["n_symbols"].alias("n_symbols"),
                (m["l"]["n"] - m["l"]["n_distinct"]).alias("n_dup_lines"),
                m["w"]["n_repeat_words"].alias("n_repeat_words"),
                m["l"]["n"].alias("n_lines"),
            ),
        ),
    )


def _ratios() -> dict[str, Column]:
    m = F.col("measures")
    return {
        "symbol_ratio": m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
        "dup_line_ratio": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "word_length": m["word_chars"] / F.greatest(m["n_words"], F.lit(1)),
    }


def sketches(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Quantile sketches as rows: lang, source, rule, bucket, n. Adding up n merges them."""
    bucket = lambda x: F.greatest(F.ceil(F.log(F.greatest(x, F.lit(FINEST)) / FINEST) / math.log(GROWTH)), F.lit(0))
    sizes = {size: F.col("measures")[size] for *_, size in SPREADS.values()}
    points = F.array(*(F.struct(F.lit(k).alias("rule"), bucket(x).alias("bucket")) for k, x in (_ratios() | sizes).items()))
    return (
        measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.explode(points).alias("p"))
        .groupBy("lang", "source", "p.rule", "p.bucket")
        .agg(F.count("*").alias("n"))
    )


def limits(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: its number of documents and the upper limit of every rule."""
    merged = sketch.groupBy(*keys, "rule", "bucket").agg(F.sum("n").alias("n"))
    group = W.partitionBy(*keys, "rule")
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(FINEST * F.pow(F.lit(GROWTH), F.col("bucket")))
    reached = lambda q: F.min(F.when(F.col("upto") >= q * F.col("docs"), value))
    ranked = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "docs": F.sum("n").over(group)})
    quantiles = ranked.groupBy(*keys, "rule").agg(
        F.struct(*(reached(share).alias(name) for name, share in QUANTILES.items())).alias("q"),
        F.first("docs").alias("docs"),
    )
    of = lambda rule: F.max(F.when(F.col("rule") == rule, F.col("q")))

    def limit(rule: str) -> Column:
        upper, count, size = SPREADS[rule]
        spread = F.greatest(of(rule)[upper] - of(rule)["median"], count / F.greatest(of(size)["median"], F.lit(1.0)))
        return of(rule)["high"] + FENCE * spread

    return quantiles.groupBy(*keys).agg(F.max("docs").alias("docs"), *(limit(rule).alias(rule) for rule in SPREADS))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add (or replace) ``base_failed`` and ``kept`` to the documents that measure() returned, with all their columns.

    The rows are written once, with what columns they have, and read for the sketches and for the verdict. Null
    languages and sources are groups of their own. An empty table gives an empty result.
    """
    measured = stored(measured, "quality")
    sketch = stored(sketches(measured, lang, source), "quality-sketches")
    by_lang = limits(sketch, ["lang"])
    by_source = limits(sketch, ["lang", "source"])
    chosen = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    chosen = chosen.select(
        F.struct(
            F.col("s.lang").alias("lang"),
            F.col("s.source").alias("source"),
            *(((F.col("s.docs") * F.col(f"s.{r}") + SHARED * F.col(f"l.{r}")) / (F.col("s.docs") + SHARED)).alias(r) for r in SPREADS),
        ).alias("_limits")
    )
    m, ratios = F.col("measures"), _ratios()
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    within = F.lit(True)
    for rule, ratio in ratios.items():
        within = within & (ratio <= F.col("_limits")[rule])
    same_group = measured[lang].eqNullSafe(F.col("_limits.lang")) & measured[source].eqNullSafe(F.col("_limits.source"))
    return (
        measured.join(chosen, same_group, "left")
        .withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(within, F.lit(True))})
        .drop("_limits")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its measures, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = measure(docs).select("doc_id", "lang", "source", "measures")
    judged = judge(measured)
    return judged.select(
        "doc_id",
        *(F.col(f"measures.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
    )
