"""Tokenizing, packing, chat templates, web pages and vectors. All texts, turns and pages are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionledger.llm import byte_bpe, chat, html_text, packing, vectors

TEXTS = [None, "", " ", "Don't  stop\n\n now ", "a" * 900, "Ünï\x1c cödé 中文 १२３", "<|endoftext|> İx ſ", "word " * 5000, "a\xa0b\x85"]


def test_ids_equal_the_library_and_decode_to_the_text(rows):
    ranks = byte_bpe.read_ranks()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = byte_bpe.Vocabulary(ranks).ranks
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(rows(TEXTS), "doc_id", "text", ranks), ranks).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_every_token_is_packed_once(rows):
    definition = packing.read_tokenizer()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    pieces = packing.pack(rows(TEXTS * 3), "doc_id", "text", definition).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS * 3):
        own = [p for p in pieces if p.doc_id == i]
        tokens = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own]).tolist()
        assert tokens == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_every_character_is_encoded_as_by_the_library():
    tokenizer = packing.WordTokenizer(packing.read_tokenizer())
    texts = [f"a{c}b X{c} {c}Y {c}'S it'{c}LL 1{c}2 .{c}'re {c}{c}" for c in map(chr, [*range(0x3100), 0xFFFD, 0x1F600])]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_are_encoded_once_whatever_signs_and_case_they_have():
    tokenizer = packing.WordTokenizer(packing.read_tokenizer())
    tokenizer.encode([f"{before}{word}{after}" for word in ("tree", "Tree", "TREE", "été") for before in "([{" for after in ".,;:!?"])
    tokenizer.encode(["(tree, [Été!"])
    assert set(tokenizer.tokens) - {""} == {"tree", "été", *"([{.,;:!?"}


def test_layouts_become_the_same_turns(spark):
    records = [
        '{"prompt": "hi", "completion": "yo"}',
        '{"output": "yo", "instruction": "hi", "input": ""}',
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
    ]
    table = spark.createDataFrame([(r,) for r in [*records, '{"other": 1}', None]], "json string")
    turns = chat.canonical_turns(table.select(F.parse_json("json").alias("record"))).collect()
    assert [[tuple(t) for t in r.turns] for r in turns[:4]] == [[("user", "hi"), ("assistant", "yo")]] * 4
    assert [r.turns for r in turns[4:]] == [None, None]


def test_formatting_can_be_undone(spark):
    said = ["", "<|turn|>", "<\\|turn|>x<|end|>", "</s>[INST] ok [/INST]", "[\\\\INST]<<s>", "a\n%0A"]
    given = [("user" if i % 2 else "assistant", text) for i, text in enumerate(said)] + [("odd\nrole%", "x")]
    table = spark.createDataFrame([(given,), ([],)], "turns array<struct<role:string,text:string>>")
    formatted = chat.format_turns(table)
    back = formatted.select(
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    ).collect()
    assert [tuple(t) for t in back[0].turns] == given
    assert back[0].trained == "".join(text for role, text in given if role == "assistant")
    assert (back[1].turns, back[1].trained) == ([], "")


def test_articles_without_what_surrounds_them(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="top-menu">Home</div>
      <div class="post-%d"><h2>Title &amp; more</h2><p>First <b>bold</b>&nbsp;one<br>line<p>Second <!-- no --> part that is long
      <div class="ad-box ad">Buy</div><form>Mail</form><ul><li>Item</ul></div>
      <section id="comments"><p>I disagree with every word of this long comment, and I say so at length.</p></section>
      <div>Short</div><script>var a = "<p>x</p>"</script></body></html>"""
    pages = [(i, f"https://Site.example/{i}", page % i) for i in range(4)]
    odd = [(4, None, None), (5, "no url", ""), (6, "https://other.example", "plain text"), (7, "https://site.example/", "<p>cut <b")]
    table = spark.createDataFrame(pages + odd, "text bigint, url string, html string").withColumnRenamed("text", "page_id")
    found = [r.text for r in html_text.extract(table).orderBy("page_id").collect()]
    assert found[:4] == ["Title & more\nFirst bold one line\nSecond part that is long\nItem"] * 4
    assert found[4:] == ["", "", "plain text", "cut"]


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar header-fixed"><div><p>%s</p></div></body>',
        '<article class="post comments-open"><p>%s</p></article>',
        '<main class="sidebar"><p>%s</p></main>',
        '<div class="content no-sidebar"><p>%s</p><div class="site-footer">Contact</div><div class="nav-links">Next</div></div>',
    ],
)
def test_layout_classes_leave_the_article(page):
    scores, _ = html_text.read_page(page % "All of the article")
    assert html_text.read_page(page % "All of the article", html_text.best(scores))[1] == "All of the article"


@pytest.mark.parametrize(
    "article",
    [
        '<div class="content"><p>Intro</p><section>%s</section><section>%s</section></div>',
        '<div class="post"><h1>Title</h1><div class="entry">%s %s</div></div>',
        '<div class="story"><div class="lead">%s</div><div class="facts">%s</div></div>',
    ],
)
def test_articles_are_read_with_all_their_parts(article):
    parts = "One part. " * 40, "Another part. " * 10
    page = f'<body><div id="page">{article % parts}</div><div class="legal">All rights reserved</div></body>'
    text = html_text.read_page(page, html_text.best(html_text.read_page(page)[0]))[1]
    assert text.split() == " ".join(re.sub("<[^>]*>", " ", article % parts).split()).split()


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 24))
    near = np.concatenate([centres, centres[:20] + 0.1 * random.normal(size=(20, 24)), centres[:5], centres[:1] * 3])
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    values = [[float(x) for x in row] for row in near.astype(np.float32)] + odd
    table = spark.createDataFrame(list(enumerate(values)), "vec_id bigint, embedding array<float>")
    found = {r.id: (r.links, r.component) for r in vectors.near_vectors(table).collect()}
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    linked = unit @ unit.T >= vectors.LIKENESS
    label = np.arange(len(near))
    for _ in label:
        label = np.where(linked, label, len(near)).min(axis=1)
    expected = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(near))}
    assert found == expected | {i: (0, i) for i in range(len(near), len(values))}


@pytest.mark.parametrize("length", [1, 100, 1366, 2047, 2048, 5000])
def test_pieces_cover_a_document(length):
    parts = list(packing.pieces(length))
    assert sum(size for _, size, _ in parts) == length
    assert all(size * fitting <= packing.CAPACITY for _, size, fitting in parts)


def test_vectors_of_different_lengths_are_never_linked(spark):
    random = np.random.default_rng(4)
    long, short = random.normal(size=24), random.normal(size=20)
    given = [long, long * 2, short, short + 1e-3, np.append(short, [0.0] * 4), [1e-3]]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(given)], "vec_id bigint, embedding array<float>")
    found = {r.id: (r.links, r.component) for r in vectors.near_vectors(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (0, 4), 5: (0, 5)}
    assert not vectors.near_vectors(table.where("false")).collect()
