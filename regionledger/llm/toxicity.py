"""Toxicity scores from a small recurrent network that reads every window of every text.

Each word is given to the network as numbers: how strongly the word itself, and
how strongly its first and last letters, go with toxic documents in the training
rows. The letters catch forms never seen that keep a known beginning or end. A
gated recurrent layer reads each window of words in both directions, attention
picks the words that matter, and a text is as toxic as its most toxic window.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionledger.llm.common import share_package
from regionledger.llm.token_arrays import groups
from regionledger.sources.tables import read_table

#: Words per window, a power of two. A window begins at every word.
WINDOW = 32
#: Training takes at most so many different texts of each label, chosen by a hash of their text. Up to 1000, Spark drops the
#: others before it moves them.
SAMPLE = 1000
#: Evidence weaker than this (in standard deviations, roughly) is noise and counts as none.
LEAST_EVIDENCE = 2.5
UNITS, ROUNDS, STEPS_A_ROUND, BATCH, RATE = 4, 6, 60, 128, 0.03


#: Numbers that words and their parts are hashed to.
FORMS = 1 << 22


def forms(part: str) -> tuple[int, ...]:
    """A word and its beginnings and end, as the numbers under which evidence is kept."""
    word = part.strip(string.punctuation)
    parts = word, f"{word[:4]}-", f"{word[:5]}--", f"-{word[-5:]}"
    return tuple([crc32(form.encode("utf-8", "replace")) % FORMS for form in parts])


INPUTS = len(forms(""))
#: Words remembered per worker; beyond that the memory starts afresh. It saves time only and never changes a result.
REMEMBERED = 1_000_000


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Signed root of the likelihood ratio that toxic documents hold a form more often than by chance."""
    found = np.flatnonzero(toxic + clean)
    strengths = np.zeros(len(toxic), np.float32)
    toxic, clean = toxic[found], clean[found]
    seen = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(toxic > 0, toxic * np.log(toxic / (seen * share)), 0)
        ratio += np.where(clean > 0, clean * np.log(clean / (seen * (1 - share))), 0)
    strength = np.where(toxic > seen * share, np.sqrt(np.maximum(2 * ratio, 0)), 0)
    strengths[found] = np.where(strength >= LEAST_EVIDENCE, np.minimum(strength, 12), 0) / 4
    return strengths


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, first): where windows begin in the joined documents, and each document's first window.

    Each document is followed by WINDOW rows without evidence. One without words has one empty window.
    """
    count = np.maximum(lengths, 1)
    first = np.cumsum(count) - count
    begins = np.cumsum(lengths + WINDOW) - lengths - WINDOW
    return np.arange(count.sum()) + np.repeat(begins - first, count), first


def distinct(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts of the distinct windows, which of them each window equals), so that equal ones are read once."""
    numbers, span = rows.astype(np.int64), 1
    while span < WINDOW // 2:
        numbers = pd.factorize(numbers[:-span] << 32 | numbers[span:])[0]
        span *= 2
    which = pd.factorize(numbers[starts] << 32 | numbers[starts + span])[0]
    return starts[np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))], which


def inputs_at(table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Inputs of the windows that begin there: (word, window, input)."""
    return np.take(table, rows[starts + np.arange(WINDOW)[:, None]], axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Bidirectional gated recurrent network with attention pooling; weights by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * 0.4).astype(np.float32)
        weights = {"attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.full(1, -2, np.float32)}
        for way in "fb":
            weights |= {f"x{way}": draw(INPUTS, 3 * UNITS), f"h{way}": draw(UNITS, 3 * UNITS), f"c{way}": draw(3 * UNITS)}
        return cls(weights)

    def read(self, x: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States after each word, (word, unit, window); x is (word, window, input). Steps gets what gradients need.

        There are many windows and few units, so windows come last here: numpy is fast on long rows only.
        """
        w, n = self.weights, UNITS
        from_input, from_state, constant = w[f"x{way}"].T, w[f"h{way}"].T, w[f"c{way}"][:, None]
        state, states = np.zeros((n, x.shape[1]), np.float32), np.empty((len(x), n, x.shape[1]), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            inputs, memory = from_input @ x[t].T + constant, from_state @ state
            gates = _sigmoid(inputs[: 2 * n] + memory[: 2 * n])
            keep, reset = gates[:n], gates[n:]
            new = np.tanh(inputs[2 * n :] + reset * memory[2 * n :])
            if steps is not None:
                steps.append((t, *(part.T.copy() for part in (state, keep, reset, new, memory[2 * n :]))))
            state = states[t] = (1 - keep) * new + keep * state
        return states

    def logits(self, table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score of each window before the sigmoid, some windows at a time to bound the memory for their states."""
        some = (starts[start : start + 1024] for start in range(0, len(starts), 1024))
        parts = [self._forward(inputs_at(table, rows, own))[0] for own in some]
        return np.concatenate(parts) if parts else np.empty(0, np.float32)

    def _forward(self, x: np.ndarray, steps: dict[str, list] | None = None) -> tuple:
        ahead, back = (self.read(x, way, steps and steps[way]) for way in "fb")
        states = np.concatenate([ahead, back], axis=1).transpose(0, 2, 1).copy()
        weight = np.exp(states @ self.weights["attend"])
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,twu->wu", weight, states)
        return pooled @ self.weights["out"] + self.weights["bias"], pooled, weight, states

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, n, steps = self.weights, UNITS, {"f": [], "b": []}
        logits, pooled, weight, states = self._forward(x, steps)
        error = (_sigmoid(logits) - labels) / len(labels)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = np.outer(error, w["out"])
        of_weight = np.einsum("twu,wu->tw", states, to_pooled)
        to_score = weight * (of_weight - (weight * of_weight).sum(axis=0))
        grads["attend"] = np.einsum("tw,twu->u", to_score, states)
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        for way, own in (("f", slice(n)), ("b", slice(n, None))):
            sums = {k: np.zeros_like(w[f"{k}{way}"]) for k in "xhc"}
            carried = np.zeros((x.shape[1], n), np.float32)
            for t, before, keep, reset, new, memory in reversed(steps[way]):
                d = carried + to_states[t][:, own]
                to_new = d * (1 - keep) * (1 - new**2)
                gates = np.concatenate(
                    [d * (before - new) * keep * (1 - keep), to_new * memory * reset * (1 - reset)], axis=1
                )
                to_inputs = np.concatenate([gates, to_new], axis=1)
                to_memory = np.concatenate([gates, to_new * reset], axis=1)
                sums["x"] += x[t].T @ to_inputs
                sums["h"] += before.T @ to_memory
                sums["c"] += to_inputs.sum(axis=0)
                carried = d * keep + to_memory @ w[f"h{way}"].T
            grads |= {f"{k}{way}": v for k, v in sums.items()}
        return grads


@dataclass
class Model:
    """What a worker needs to score texts."""

    network: Network
    known: dict[int, float]
    rows: dict[str, int] = field(default_factory=dict)
    table: list[list[float]] = field(default_factory=list)

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text, from all its windows."""
        words = [text.lower().split() for text in texts]
        new = set().union(*words).difference(self.rows)
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows.clear()
            new = set().union(*words)
        if not self.table:
            self.table.append([0.0] * INPUTS)
            self.numbered = {tuple(self.table[0]): 0}
        for word in new:
            values = tuple([self.known.get(form, 0.0) for form in forms(word)])
            row = self.numbered.get(values)
            if row is None:
                row = self.numbered[values] = len(self.table)
                self.table.append(list(values))
            self.rows[word] = row
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        after = [0] * WINDOW
        numbers = chain.from_iterable(chain(map(self.rows.__getitem__, own), after) for own in words)
        rows = np.fromiter(numbers, np.int64, lengths.sum() + WINDOW * len(words))
        starts, first = windows(lengths)
        read, which = distinct(rows, starts)
        logits = self.network.logits(np.array(self.table, np.float32), rows, read)
        return _sigmoid(np.maximum.reduceat(logits[which], first))


def train(texts: list[str], labels: list[int]) -> Model:
    """Learn from whole texts and their labels (0 or 1).

    A text's own label is left out of the evidence that the network sees for it, so that words found in one text only
    say nothing. Of each text, the window that now looks most toxic is the one that learns its label.
    """
    toxic = np.array(labels, bool)
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.5
    number: dict[str, int] = {}
    forms_of, words_of = array("i"), []
    for text in texts:
        words = text.lower().split()
        for word in set(words).difference(number):
            number[word] = len(number)
            forms_of.extend(forms(word))
        words_of.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    del number
    table = np.array(forms_of, np.int32).reshape(-1, INPUTS)
    counts = np.zeros((2, FORMS))
    for words, label in zip(words_of, toxic, strict=True):
        counts[int(label), np.unique(table[words])] += 1
    strength = evidence(counts[1], counts[0], share)
    model = Model(Network.new(), {int(i): float(strength[i]) for i in np.flatnonzero(strength)})
    if not len(toxic) or toxic.all() or not toxic.any():
        model.network.weights["out"][:] = 0
        model.network.weights["bias"][:] = 4.0 if len(toxic) and toxic.all() else -4.0
        return model
    without = {1: evidence(np.maximum(counts[1] - 1, 0), counts[0], share), 0: evidence(counts[1], np.maximum(counts[0] - 1, 0), share)}
    # a word's row depends on the label of its text; row 0 has no evidence, as strengths are never negative
    values = np.concatenate([np.zeros((1, INPUTS), np.float32), without[0][table], without[1][table]])
    values, row_of = np.unique(values, axis=0, return_inverse=True)
    after = np.zeros(WINDOW, np.int64)
    rows = np.concatenate(
        [part for words, label in zip(words_of, toxic, strict=True) for part in (row_of[1 + words + int(label) * len(table)], after)]
    )
    lengths = np.array([len(words) for words in words_of])
    starts, which = distinct(rows, windows(lengths)[0])
    # equal windows of a text count once
    pairs = np.unique(np.repeat(np.arange(len(lengths)), np.maximum(lengths, 1)) << 32 | which)
    owner, which = pairs >> 32, pairs & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    network, chosen = model.network, None
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    random, step = np.random.default_rng(11), 0
    for _ in range(ROUNDS):
        if chosen is None:
            looks = np.lib.stride_tricks.sliding_window_view(values.sum(axis=1)[rows], WINDOW).sum(axis=1)[starts]
        else:
            looks = network.logits(values, rows, starts)
        chosen = starts[which[np.lexsort((-looks[which], owner))[first]]]
        for _ in range(STEPS_A_ROUND):
            step += 1
            some = random.integers(0, len(chosen), BATCH)
            for name, grad in network.gradients(inputs_at(values, rows, chosen[some]), toxic[some].astype(np.float32)).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
    return model


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Train on at most SAMPLE texts of each label, copies counted once; rows with a null text or label teach nothing."""
    share_package(labelled.sparkSession)
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(text, label).distinct()
    order = W.partitionBy(label).orderBy(F.xxhash64(text), text)
    rows = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE).drop("n").toArrow()
    return train(rows[text].to_pylist(), rows[label].to_pylist())


def sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of one document for each text that ``learn`` would choose, found without moving any text."""
    hashes = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    known = hashes.join(labels.where(F.col("toxic").isin(0, 1)), "doc_id")
    different = known.groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    order = W.partitionBy("toxic").orderBy("hash")
    return different.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE).select("doc_id", "toxic")


def toxicity(texts: Column, model: Model) -> Column:
    """Score from 0 to 1 of every whole text; null and empty texts score like a text without any evidence."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.score(group) for group in groups(text.as_py() for text in batch)]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return scored(texts)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all of ``documents`` with a model that learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = learn(docs.join(F.broadcast(sampled(docs, labels)), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
