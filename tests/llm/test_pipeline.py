"""The corpus pipeline over made-up documents, odd ones included."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

LANGUAGES = {"xx": "ba be bi bo bu da de di do du".split(), "yy": "zon zen zin zan zun kron kren krin kran krun".split()}


def prose(lang: str, seed: int, length: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join(a + b for a, b in zip(chance.choices(LANGUAGES[lang], k=length), chance.choices("lam mer nis tok rup".split(), k=length)))


def table(spark, texts: list[tuple[str | None, str | None]]):
    rows = [(i, text, lang, None, len(text or ""), "a", 1, "b") for i, (text, lang) in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, _text string, _found int, row string"
    return spark.createDataFrame(rows, schema)


def test_every_stage_keeps_the_columns_and_the_clean_documents(spark):
    passage = prose("xx", 999, 30)
    clean = [(prose(lang, seed), lang) for seed in range(20) for lang in LANGUAGES]
    odd = [(None, None), ("", "xx"), (" \n", None), ("123 456", "yy"), (clean[0][0], "xx"), (f"{clean[2][0]} more", None)]
    sharing = [(f"{prose('xx', seed)} {passage}", "xx") for seed in (101, 102)]
    docs = table(spark, [*clean, *odd, *sharing, ("dalam " * 60, "xx")])
    given = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == given
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(len(clean)), len(clean) + len(odd), len(clean) + len(odd) + 1}
    assert all(left[i].text == text and left[i]._text == "a" for i, (text, _) in enumerate(clean))
    first, second = (left[len(clean) + len(odd) + i].text for i in (0, 1))
    assert first.endswith(passage) and passage not in second
    assert docs.where(F.char_length("text") != F.col("n_chars")).count() == 0


def test_stages_over_an_empty_table(spark):
    docs = table(spark, [("x", "xx")]).where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
