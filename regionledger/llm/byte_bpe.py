"""Byte-level BPE: encoding by replaying merges over all distinct words of a batch at once, and decoding.

The vocabulary is a rank file: per line a token in base64 and its rank, which
is also its id. Instead of tokenizing word after word, one array holds the rank of
the merge at every position of all words. Each pass makes the next merge of every
word at once, and updates only the neighbours of merged pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionledger.llm.common import share_package
from regionledger.llm.token_arrays import WHITE, Memory, encode, groups, list_array, pack_ids
from regionledger.sources.tables import read_table

#: The split pattern of the rank files; no merge crosses its matches.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: White space belongs to the word after it, so that a match of PATTERN never spans two parts.
PART = rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words of more bytes are merged one by one; the others take part in the replay over all words.
LONG = 200
NONE = 1 << 30


class Vocabulary:
    """Tokens by rank, and what this worker has already encoded with them."""

    loaded: dict[int, Vocabulary] = {}

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = sorted(
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        self.pairs, self.merged = np.array([*merges, (NONE << 32, NONE)], np.int64).T.copy()
        self.parts, self.words = Memory(), Memory()
        self.split = regex.compile(PATTERN).findall
        self.cut = re.compile(PART).findall

    @classmethod
    def of(cls, rank_lines: bytes) -> Vocabulary:
        """The worker's vocabulary for this rank file; a worker keeps one across tasks."""
        key = hash(rank_lines)
        if key not in cls.loaded:
            cls.loaded = {key: cls(rank_lines)}
        return cls.loaded[key]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, NONE if there is none."""
        pairs = left << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.merged[found], NONE)

    def merge_long(self, word: bytes) -> list[int]:
        """Token ids of one word, in time that hardly grows faster than its length."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        rank = lambda a, b: self.ranks.get(self.tokens[ids[a]] + self.tokens[ids[b]], NONE)
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting = [(r, i) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) < NONE]
        heapq.heapify(waiting)
        while waiting:
            r, at = heapq.heappop(waiting)
            right = after[at]
            if ids[at] < 0 or right < 0 or rank(at, right) != r:
                continue
            ids[at], ids[right] = r, -1
            beyond = after[at] = after[right]
            if beyond >= 0:
                before[beyond] = at
                if (new := rank(at, beyond)) < NONE:
                    heapq.heappush(waiting, (new, at))
            if before[at] >= 0 and (new := rank(before[at], at)) < NONE:
                heapq.heappush(waiting, (new, before[at]))
        return [i for i in ids if i >= 0]

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word.

        The index holds, for every position in any word, the rank at which it merges with the next. Each pass takes
        every word's next merge from it: the lowest rank, and of equal ones the first.
        """
        short = [word if len(word) <= LONG else b"" for word in words]
        lengths = np.fromiter(map(len, short), np.int64, len(short))
        ids = self.byte_ids[np.frombuffer(b"".join(short), np.uint8)]
        word = np.repeat(np.arange(len(short)), lengths)
        index = np.full(len(ids), NONE)
        same = np.flatnonzero(word[1:] == word[:-1])
        index[same] = self.ranks_of(ids[same], ids[same + 1])
        finished = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(index << 32 | np.arange(len(ids)), first)
            open_words = best >> 32 < NONE
            at, rank = best[open_words] & 0xFFFFFFFF, best[open_words] >> 32
            ids[at] = rank
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            index[at] = NONE
            for left, right in ((at - 1, at), (at, at + 2)):  # only pairs that touch a merged one change
                inside = (left >= 0) & (right < len(ids))
                left, right = left[inside], right[inside]
                together = word[left] == word[right]
                left, right = left[together], right[together]
                index[left] = self.ranks_of(ids[left], ids[right])
            going_on = np.repeat(open_words, np.diff(first, append=len(ids)))
            finished.append((word[~going_on], ids[~going_on]))
            kept &= going_on
            ids, word, index = ids[kept], word[kept], index[kept]
        at_word = np.concatenate([np.empty(0, np.int64), *(w for w, _ in finished)])
        order = np.argsort(at_word, kind="stable")
        packed = np.concatenate([np.empty(0, np.int64), *(i for _, i in finished)])[order].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(at_word, minlength=len(words)))).tolist()
        results = [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        for i, long in enumerate(words):
            if len(long) > LONG:
                results[i] = pack_ids(self.merge_long(long))
        return results

    def encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        split = [[part] if part[1:].isalpha() and part[0] == " " else self.split(part) for part in parts]
        replay = lambda words: self.replay([word.encode() for word in words])
        self.words.recall({word for words in split for word in words}, replay)
        return (b"".join(map(self.words.__getitem__, words)) for words in split)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return encode(texts, self.cut, self.encode_parts, self.parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def forget(self) -> None:
        """Free what tasks have remembered."""
        self.parts.forget()
        self.words.forget()


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of a tokenizer folder, by default the one that TOKENIZER_DIR names. Its size doesn't grow."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, key: str, text: str, ranks: bytes, decode: bool = False) -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text, for every row. Null and empty texts have no ids.

    With ``decode``, also ``decoded``, the bytes that the ids stand for, made where the ids are.
    """
    share_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(ranks)
        for batch in batches:
            done = 0
            for group in groups(value.as_py() for value in batch.column(1)):
                ids = vocabulary.encode(group)
                columns = [batch.column(0).slice(done, len(group)), list_array(ids)]
                if decode:
                    columns.append(pa.array(map(vocabulary.decode, ids), pa.binary()))
                done += len(group)
                yield pa.RecordBatch.from_arrays(columns, schema.names)
        vocabulary.forget()

    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema = schema.add("decoded", T.BinaryType())
    return docs.select(key, text).mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for. Null ids give null."""

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        decode = Vocabulary.of(ranks).decode
        own = (None if a.values is None else decode(a.values.to_numpy()) for a in arrays)
        return pa.array(own, pa.binary())

    return encoded.withColumn("decoded", decoded(ids))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``; per document, its number of tokens and digests of both results."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", ranks, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
