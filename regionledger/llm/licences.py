"""Finding licences in texts through the rarest words of their wording.

A template is a licence's name or a notice from its text, with the phrases that
must stand in it word for word. The index posts each template under those words
of its phrases that the fewest documents have, by their position. A text's own
rare words lead to the places where a template could begin; where all of the
template's rare words agree on a place, its phrases are checked there, and the
share of its wording that is in place becomes the score. Texts without any rare
word are done after one look, and no text leaves its task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.llm.common import bound
from regionledger.sources.tables import read_table

#: What lies between words once A-Z are in lower case: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Template:
    """A licence's label and wording; square brackets enclose the phrases that are mandatory."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return self.wording.replace("[", " ").replace("]", " ").split()

    @property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """Each mandatory phrase with the position of its first word."""
        found, at = [], 0
        for i, part in enumerate(self.wording.replace("]", "[").split("[")):
            if i % 2:
                found.append((at, part.split()))
            at += len(part.split())
        return found


#: Names that by themselves tell the licence.
NAMES = (
    Template("gpl", "[gnu general public license]"),
    Template("apache", "[apache license]"),
    Template("cc-by", "[cc by]"),
    Template("mit", "[mit license]"),
)
#: Other names, and notices that stand in a licence's text or are to be copied into files under it.
NOTICES = (
    Template("lgpl", "[gnu lesser general public license]"),
    Template("agpl", "[gnu affero general public license]"),
    Template("mpl", "[mozilla public license]"),
    Template("bsd", "[bsd license]"),
    Template("cc-by-nc", "[cc by nc]"),
    Template("cc-by-nd", "[cc by nd]"),
    Template("cc-by-sa", "[cc by sa]"),
    Template("cc-by", "[creative commons attribution]"),
    Template("gpl", "this program is [free software you can redistribute it] and or modify it under the terms of the [gnu general public license]"),
    Template("apache", "[licensed under the apache license version 2 0] the license you [may not use this file except in compliance] with the license"),
    Template("mit", "[permission is hereby granted free of charge] to any person obtaining a copy of this software and associated documentation files"),
    Template("isc", "[permission to use copy modify and or distribute this software] for any purpose with or without fee is hereby granted"),
    Template("bsd", "[redistribution and use in source and binary forms] with or without modification are permitted provided that"),
    Template("cc0", "to the extent possible under law the author s [has waived all copyright and related or neighboring rights]"),
    Template("unlicense", "this is [free and unencumbered software released into the public domain]"),
)
#: Rare words by which a template is posted; all of them must agree on a place.
RARE = 2


def licence_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def document_frequencies(docs: DataFrame, text: str, templates: tuple[Template, ...]) -> dict[str, int]:
    """How many documents have each word of the templates' phrases; as many entries as the phrases have words."""
    known = sorted({word for t in templates for _, phrase in t.phrases for word in phrase})
    own = F.array_intersect(F.lit(known), licence_words(F.col(text)))
    counted = docs.select(F.explode(own).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return {row.word: row.n for row in counted.collect()}


def postings(templates: tuple[Template, ...], frequencies: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """(word, template, position, number of the template's postings) of each template's RARE rarest mandatory words."""
    index = []
    for number, template in enumerate(templates):
        places = [(frequencies.get(w, 0), at + i, w) for at, phrase in template.phrases for i, w in enumerate(phrase)]
        rarest = sorted(places)[:RARE]
        index += [(word, number, at, len(rarest)) for _, at, word in rarest]
    return index


def _candidates(words: Column, index: list[tuple[str, int, int, int]]) -> Column:
    """Array of (template, start) on which all rare words of a template agree."""
    posted = F.array(
        *(
            F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(at).alias("at"), F.lit(n).alias("n"))
            for w, t, at, n in index
        )
    )
    own = F.array_intersect(F.lit(sorted({entry[0] for entry in index})), words)

    def begun(place: Column) -> Column:
        mine = F.filter(posted, lambda p: (p["word"] == place["word"]) & (p["at"] <= place["i"]))
        return F.transform(mine, lambda p: F.struct(p["template"], (place["i"] - p["at"]).alias("start"), p["n"]))

    def agreed(starts: Column) -> Column:
        # Equal entries are neighbours, so the n-th from here is equal only where n words agree.
        same = lambda s, i: F.coalesce(F.get(starts, i + s["n"] - 1) == s, F.lit(False))
        return F.filter(starts, same)

    def located(rare: Column) -> Column:
        places = F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("i")))
        places = F.filter(places, lambda p: F.array_contains(rare, p["word"]))
        return bound(F.sort_array(F.flatten(F.transform(places, begun))), agreed)

    none = F.array().cast("array<struct<template:int,start:int,n:int>>")
    return bound(own, lambda rare: F.when(F.size(rare) == 0, none).otherwise(located(rare)))


def _match(words: Column, candidate: Column, templates: tuple[Template, ...]) -> Column:
    """(label, named, start, share of the wording in place) of a candidate; null where a mandatory phrase is missing."""
    start, result = candidate["start"], F.lit(None)
    for number, template in enumerate(templates):
        complete = F.lit(True)
        for at, phrase in template.phrases:
            complete = complete & (F.slice(words, start + F.lit(at + 1), F.lit(len(phrase))) == F.lit(phrase))
        wording = F.lit(template.words)
        in_place = F.zip_with(wording, F.slice(words, start + 1, len(template.words)), lambda a, b: F.when(a == b, 1))
        share = F.size(F.array_compact(in_place)) / F.lit(len(template.words))
        found = F.struct(
            F.lit(template.label).alias("label"), F.lit(template in NAMES).alias("named"), start.alias("start"), share.alias("share")
        )
        result = F.when((candidate["template"] == number) & complete, found).otherwise(result)
    return result


def find_licences(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """Add (or replace) ``n_words`` and ``licences``, every place of every template: label, named, start and share.

    ``named`` tells a licence's plain name from other wording, ``start`` counts words from 0, and ``share`` is the
    part of the template's words that stand in place. Null and empty texts have neither words nor licences. Every
    row is scanned by itself, so repeated rows stay; an empty table gives an empty result.
    """
    index = postings(templates, document_frequencies(docs, text, templates))

    def scanned(words: Column) -> Column:
        matches = F.transform(_candidates(words, index), lambda c: _match(words, c, templates))
        return F.struct(F.size(words).cast("long").alias("n"), F.array_compact(matches).alias("found"))

    added = docs.withColumn("licences", bound(licence_words(F.col(text)), scanned))
    return added.withColumns({"n_words": F.col("licences.n"), "licences": F.col("licences.found")})


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: where licences are named, and the labels of all licences found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_licences(docs).select("doc_id", "n_words", "licences")
    named = F.filter("licences", lambda m: m["named"])
    labels = lambda matches: F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(named, lambda m: m["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
