"""Periodic passages, licences and shared openings against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from regionledger.llm import licences, prefix_tree
from regionledger.llm.periodic_runs import collapse_runs, run_digests


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch by its smallest period, found by trying all periods, the smallest first."""
    runs: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                continue
            length = i - start + period
            inside = any(s <= start and start + length <= s + n for s, n, _ in runs)
            if length >= max(6, 4 * period) and not inside:
                runs.append((start, length, period))
            start = i + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trying_all_periods(spark, rows):
    chance = random.Random(7)
    texts: list[str | None] = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x " * 3000, "é é é é é é b"]
    for _ in range(150):
        unit = [chance.choice("ab") for _ in range(chance.randint(1, 6))]
        words = [chance.choice("abc") for _ in range(chance.randint(0, 9))] + unit * chance.randint(1, 9)
        texts.append(" ".join(words + [chance.choice("abc") for _ in range(chance.randint(0, 12))]))
    found = {r.doc_id: r for r in collapse_runs(rows(texts + texts[-3:])).collect()}
    assert len(found) == len(texts) + 3
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].n_words == len(words)
        assert [tuple(run) for run in found[i].runs] == runs, text
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_longest_run_is_reported_and_texts_without_runs_have_none(spark, rows):
    one, none = run_digests(rows(["a b a b a b a b c d d d d d d", None])).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,8,2\n9,6,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_runs_and_licences_of_an_empty_table(spark, rows):
    empty = rows(["x"]).where("false")
    assert collapse_runs(empty).count() == 0
    assert licences.find_licences(empty).count() == 0


def plain_licences(words: list[str]) -> list[tuple[str, bool, int]]:
    found = []
    for template in licences.NAMES + licences.NOTICES:
        for start in range(len(words)):
            if all(words[start + at : start + at + len(p)] == p for at, p in template.phrases):
                found.append((template.label, template in licences.NAMES, start))
    return sorted(found)


def test_licences_equal_those_found_by_trying_every_place(spark, rows):
    # Made-up notices, some of them altered.
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
    texts = [
        None,
        "",
        "license",
        "MIT License, mit-license; MIT\nLICENSE",
        "Licensed under CC BY-NC 4.0.",
        gpl,
        gpl.replace("modify", "change"),
        gpl.replace("redistribute", "sell"),
        "İ GNU\x00General\x7fPublic License Apache license",
        "apache " * 3000 + "license",
        "the GNU General Public",
        gpl,
    ]
    found = {r.doc_id: r for r in licences.find_licences(rows(texts)).collect()}
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = "".join(c if c.isalnum() or not c.isascii() else " " for c in lowered).split(" ")
        words = [w for w in words if w]
        assert found[i].n_words == len(words)
        assert sorted((m.label, m.named, m.start) for m in found[i].licences) == plain_licences(words), text
    shares = {i: max(m.share for m in found[i].licences if not m.named and m.label == "gpl") for i in (5, 6)}
    assert shares[5] == 1.0 and 0.9 < shares[6] < 1.0
    assert {m.label for m in found[7].licences} == {"gpl"} and all(m.named for m in found[7].licences)


def plain_tree(conversations: dict[int, tuple]) -> Counter:
    members = defaultdict(list)
    for conversation in sorted(conversations):
        turns = conversations[conversation]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, own in members.items():
        words = len(opening[-1][1].split()) if opening else 0
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(own) - 1) * words
    digest = lambda opening: hashlib.sha256(
        ",".join(str(c) for c in members[opening] if conversations[c] == opening).encode()
    ).hexdigest()
    return Counter(
        (own[0], len(o), members[o[:-1]][0] if o else None, len(own), children[o], leaves[o], saved[o], digest(o))
        for o, own in members.items()
    )


@pytest.mark.parametrize("longest", [prefix_tree.LONGEST, 1024])
def test_openings_equal_those_of_a_plain_tree(spark, monkeypatch, longest):
    """With the smallest sketch, too, in which most counters meet several openings."""
    monkeypatch.setattr(prefix_tree, "LONGEST", longest)
    monkeypatch.setattr(prefix_tree, "IDS_AT_ONCE", 3)
    chance = random.Random(3)
    said = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "d e f")]
    conversations = {i * 7: tuple(chance.choices(said, k=chance.randint(0, 5))) for i in range(600)}
    conversations |= {5000 + i: (said[0],) * 4 for i in range(300)}
    conversations |= {9000 + i: (said[1], ("user", f"alone {i}"), *said * 3) for i in range(200)}
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>, id string, size int"
    given = [(c, [(r or None, t or None) for r, t in turns] or None, "x", 0) for c, turns in conversations.items()]
    table = spark.createDataFrame([*given, given[3], (None, None, "x", 0)], schema)
    found = Counter(tuple(row) for row in prefix_tree.shared_openings(table).collect())
    assert found == plain_tree(conversations)


def test_one_conversation_and_none(spark):
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>"
    one = spark.createDataFrame([(3, [("user", "a")])], schema)
    assert Counter(map(tuple, prefix_tree.shared_openings(one).collect())) == plain_tree({3: (("user", "a"),)})
    assert prefix_tree.shared_openings(one.where("false")).count() == 0
