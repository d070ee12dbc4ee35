"""Deduplication, quality rules, languages and toxicity against brute-force versions and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from regionledger.llm import language, minhash, quality, substrings, toxicity
from regionledger.llm.word_hashes import split

WORDS = [a + b for a in "ba be bi bo bu da de di do du".split() for b in "lam mer nis tok rup".split()]
ODD = [None, "", " \n\t", "one", "#", "\x1c\x85 a\xa0b", "é" * 50]


def prose(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=length)


def corpus() -> list[str | None]:
    """Exact and near copies, a passage in several texts, a long text, and odd ones."""
    base, passage = prose(1, 200), prose(2, 60)
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 12)]
    sharing = [" ".join([*prose(i, 40), *passage, *prose(i + 50, 30)]) for i in range(10, 16)]
    return [*ODD, " ".join(base), *near, *sharing, " ".join(prose(3, 9000)), " ".join(passage), " ".join(base), *ODD]


def test_repeated_passages_match_a_plain_search(rows):
    texts = corpus()
    found = {r.doc_id: r for r in substrings.remove_repeats(rows(texts)).collect()}
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        words, size = split(text), substrings.WINDOW
        removed = set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at : at + size]), i) < i:
                removed.update(range(at, at + size))
        left = b" ".join(w for k, w in enumerate(words) if k not in removed).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), len(removed), left)
        assert found[i].id == "x"
    assert len(found) == len(texts)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(rows, size):
    texts = corpus()
    found = {r.id: (r.n, r.component) for r in minhash.near_duplicates(rows(texts), size=size).collect()}
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set())
    group = list(range(len(texts)))
    for b, other in enumerate(sets):
        for a in range(b):
            if other and 100 * len(sets[a] & other) >= 80 * len(sets[a] | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found == {i: (len(own), group[i]) for i, own in enumerate(sets)}


def test_pairs_meet_in_the_first_list_that_they_share(spark):
    # the first coordinates differ in their upper bits only
    signatures = [[5, *[2**32 - 1] * 63], [5 + 2**20, *[2**32 - 1] * 63]]
    lists = spark.createDataFrame([(i, (1 << 32) + 2**32 - 1, i) for i in range(2)], "id bigint, posting bigint, component bigint")
    prefixes = spark.createDataFrame([(0, 3), (1, 3)], "id bigint, prefix bigint")
    sets = spark.createDataFrame([(i, s, [1, 2, 3]) for i, s in enumerate(signatures)], "id bigint, signature array<bigint>, shingles array<bigint>")
    assert [tuple(pair) for pair in minhash.across(lists, prefixes, sets, 80).collect()] == [(0, 1)]


def test_tables_without_rows(rows):
    none = rows(["x"]).limit(0)
    assert minhash.near_duplicates(none).collect() == []
    assert substrings.remove_repeats(none).collect() == []
    assert quality.judge(quality.measure(none)).collect() == []
    assert language.learn(none) == {}
    model = toxicity.learn(none.selectExpr("*", "1 AS toxic"))
    assert none.select(toxicity.toxicity(none.text, model)).collect() == []


def test_repetition_is_counted_in_whole_texts(rows):
    line = "a b c d e f"
    texts = [*ODD, f"{line}\n{line}", f"{line} g {line} h", "a a a a a a a", "x\n\nx\n x\nx", " ".join(prose(4, 5000))]
    for r in quality.measure(rows(texts)).collect():
        words = [w.decode() for w in split(texts[r.doc_id])]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if split(x)]
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert m.n_dup_lines == len(lines) - len(set(lines))


def test_limits_come_from_exact_quantiles_of_their_group(rows):
    """Within the sketches' error; sources with other texts have other limits."""
    chance = random.Random(5)
    texts, sources = [], []
    for source, signs, count in (("plain", 0, 300), ("code", 40, 300)):
        for _ in range(count):
            words = chance.choices(WORDS, k=chance.randint(30, 90))
            texts.append(" ".join([*words, "#" * chance.randint(0, signs), *["same\nsame"] * (signs > 0)]))
            sources.append(source)
    measured = quality.measure(rows(texts, origin=sources))
    sketch = quality.sketches(measured, source="origin")
    found = {r.source: r for r in quality.limits(sketch, ["source"]).collect()}
    taken = measured.select("origin", "measures", *(c.alias(k) for k, c in quality._ratios().items())).collect()
    for source in ("plain", "code"):
        own = [r for r in taken if r.origin == source]
        exact = lambda values, q: sorted(values)[-(-int(q * 100) * len(own) // 100) - 1]
        for rule, (upper, count, size) in quality.SPREADS.items():
            values = [r[rule] for r in own]
            median, high, top = (exact(values, q) for q in quality.QUANTILES.values())
            grain = count / exact([r.measures[size] for r in own], 0.5)
            spread = max((high if upper == "high" else top) - median, grain)
            assert found[source][rule] == pytest.approx(high + quality.FENCE * spread, rel=0.1, abs=0.01), (source, rule)
    assert found["code"].symbol_ratio > found["plain"].symbol_ratio


def test_limits_follow_the_source(rows):
    plain = [" ".join(prose(i, 50)) for i in range(60)]
    marked = [" ".join(f"{w}##" for w in prose(i, 50)) for i in range(60)]
    docs = rows([*plain, marked[0], *marked], origin=["prose"] * 61 + ["code"] * 60)
    kept = {r.doc_id: r.kept for r in quality.judge(quality.measure(docs), source="origin").collect()}
    assert all(kept[i] for i in range(60)) and not kept[60] and all(kept[i] for i in range(61, 121))


def test_languages_of_unseen_texts(rows, spark):
    tongues = {"aa": "kalo mira tuno", "bb": "strenz gropf zwack", "cc": "xiou yaei ouea"}
    make = lambda words, seed: " ".join(random.Random(seed).choices([a + b for a in words.split() for b in words.split()], k=30))
    texts = [make(words, i) for words in tongues.values() for i in range(8)]
    profiles = language.learn(rows(texts, tongue=[t for t in tongues for _ in range(8)]), lang="tongue")
    unseen = rows([*(make(words, 99) for words in tongues.values()), None, "", "12 ..."])
    found = [r[0] for r in unseen.orderBy("doc_id").select(language.identify(unseen.text, profiles)).collect()]
    assert [r.lang for r in found] == [*tongues, *["und"] * 3]
    assert all(0 <= r.score <= 1 for r in found)


def test_toxic_words_in_unseen_texts():
    insults = ["vorkun", "drizzat", "vorkunish"]
    texts = [" ".join(prose(i, 80)) for i in range(200)]
    toxic = [i % 4 == 0 for i in range(200)]
    texts = [f"{t} {insults[i % 3]}, {t}" if bad else t for i, (t, bad) in enumerate(zip(texts, toxic, strict=True))]
    model = toxicity.train(texts, list(map(int, toxic)))
    clean = " ".join(prose(900, 3000))
    scores = model.score(["", clean, f"{clean} Vorkun! {clean}", f"{clean} vorkuner"])
    assert (scores >= 0.5).tolist() == [False, False, True, True]


def test_words_count_together_wherever_they_stand():
    # made-up insults; one alone says nothing, two within a window do
    texts = [" ".join(prose(i, 80)) for i in range(200)]
    toxic = [i % 4 == 0 for i in range(200)]
    texts = [f"{t} vorkun drizzat {t}" if bad else f"{t} {('vorkun', 'drizzat', '')[i % 3]}" for i, (t, bad) in enumerate(zip(texts, toxic, strict=True))]
    model = toxicity.train(texts, list(map(int, toxic)))
    apart = f"vorkun {'... ' * 29} drizzat {'... ' * 40}"
    scores = model.score(["... " * before + apart for before in range(32, 64)])
    assert max(scores) - min(scores) < 1e-5


def test_windows_read_together_score_as_alone():
    """Against the network's formulas, one window and one word at a time."""
    network, chance = toxicity.Network.new(), np.random.default_rng(4)
    table = chance.random((50, toxicity.INPUTS), dtype=np.float32) * 3
    rows = chance.integers(0, 50, 1500)
    w, n, sigmoid = network.weights, toxicity.UNITS, lambda x: 1 / (1 + np.exp(-x))
    starts = np.arange(len(rows) - toxicity.WINDOW)
    found = network.logits(table, rows, starts)
    for start in starts[::97]:
        words, states = table[rows[start : start + toxicity.WINDOW]], {}
        for way, order in (("f", 1), ("b", -1)):
            state, seen = np.zeros(n), []
            for word in words[::order]:
                own, before = word @ w[f"x{way}"] + w[f"c{way}"], state @ w[f"h{way}"]
                keep, reset = sigmoid(own[:n] + before[:n]), sigmoid(own[n : 2 * n] + before[n : 2 * n])
                state = (1 - keep) * np.tanh(own[2 * n :] + reset * before[2 * n :]) + keep * state
                seen.append(state)
            states[way] = np.array(seen[::order])
        both = np.concatenate([states["f"], states["b"]], axis=1)
        weight = np.exp(both @ w["attend"])
        assert found[start] == pytest.approx((weight / weight.sum()) @ both @ w["out"] + w["bias"][0], abs=1e-4)


def test_copies_take_one_place_in_the_sample(rows, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", 15)
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: list(zip(texts, labels, strict=True)))
    texts = [" ".join(prose(i, 10)) for i in range(20)] * 10
    taught = toxicity.learn(rows(texts, toxic=[i % 2 for i in range(200)]))
    assert len(taught) == len(set(taught)) == 20
