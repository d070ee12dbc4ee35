"""Packing documents into training sequences of a fixed length by harmonic classes.

A class holds pieces of which the same number fills a sequence: the class of k
takes lengths just up to a k-th of the capacity. Every class fills its own
sequences with k pieces each, so no search for a fitting gap is needed and each
task packs its documents without knowing of any other.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionledger.llm.common import share_package
from regionledger.llm.token_arrays import WHITE, Memory, groups, joined, numbered, pack_ids, unpacked
from regionledger.sources.tables import read_table

CAPACITY = 2048
#: A piece goes into a class if the class then fills at least this share of its sequences, else it is cut to the exact
#: length of the next class. Pieces of which MANY fit are never cut, as their classes waste little.
FILLED, MANY = 0.94, 16
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters of text encoded at a time, which take little memory as Arrow arrays, and bytes for words already encoded.
AT_ONCE, WORDS_REMEMBERED = 4_000_000, 96 << 20
#: Latin letters, digits and ASCII signs need no normalising but lower case, so that their words can go straight to the
#: model. Both are for use inside a character class.
PLAIN, LETTERS = "!-~À-įĲ-ž", "a-zß-öø-ž"
#: What the tokenizer's split pattern finds between the letters of a plain part in lower case.
SINGLE = f"'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^{LETTERS}0-9]+"


class WordTokenizer:
    """The tokenizer of this worker, with the ids of the words it has already seen."""

    loaded: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.tokens = Memory(WORDS_REMEMBERED)
        # The model reads a byte as the character that byte-level vocabularies print for it.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.printed = {b: 256 + i for i, b in enumerate(hidden)}
        self.plain = re.compile(f"[{PLAIN}]+").fullmatch

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        key = hash(definition)
        if key not in cls.loaded:
            cls.loaded = {key: cls(definition)}
        return cls.loaded[key]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of lower-case matches of the tokenizer's split pattern, and of parts that are not PLAIN."""
        for word in words:
            if self.plain(word):
                printed = word if word.isascii() else word.encode().decode("latin-1").translate(self.printed)
                yield pack_ids([token.id for token in self.whole.model.tokenize(printed)])
            else:
                yield pack_ids(self.whole.encode(word, add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        Texts are cut at white space, and their distinct parts into words. Only distinct words are looked up one by one.
        """
        spaced = pc.replace_substring_regex(pa.array(texts, pa.string()), f"[{WHITE.replace(' ', '')}]", " ")
        parts, distinct = numbered(pc.split_pattern(spaced, " "))
        apart = pc.replace_substring_regex(pc.utf8_lower(distinct), SINGLE, r" \0 ")
        odd = pc.match_substring_regex(distinct, f"[^{PLAIN}]")
        words, distinct = numbered(pc.split_pattern(pc.if_else(odd, distinct, apart), " "))
        found = distinct.to_numpy(zero_copy_only=False).tolist()
        ids = joined(parts, joined(words, unpacked(self.tokens.recall(found, self.encode_words))))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])


def pieces(length: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, class) of the pieces into which a document of so many tokens is cut."""
    start = 0
    while length - start > 0:
        rest = length - start
        fitting = CAPACITY // rest
        if fitting >= MANY or fitting * rest >= FILLED * CAPACITY:
            yield start, rest, fitting
            return
        size = CAPACITY // (fitting + 1)
        yield start, size, fitting + 1
        start += size


class Sequences:
    """Fills the sequences of one task and hands out their pieces."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def close(self, members: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, of in members:
            yield key, start, len(ids), ids.tobytes(), of, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        for start, length, fitting in pieces(len(ids)):
            members = self.open[fitting]
            members.append((key, start, ids[start : start + length], len(ids)))
            if len(members) == fitting:
                yield from self.close(self.open.pop(fitting))

    def finish(self) -> Iterator[tuple]:
        """The sequences that no class could fill share theirs: one after the other, cut where a sequence is full."""
        members, room = [], CAPACITY
        for key, start, ids, of in (piece for fitting in sorted(self.open) for piece in self.open[fitting]):
            while len(ids):
                part = ids[:room]
                members.append((key, start, part, of))
                start, ids, room = start + len(part), ids[len(part) :], room - len(part)
                if not room:
                    yield from self.close(members)
                    members, room = [], CAPACITY
        if members:
            yield from self.close(members)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Definition of a tokenizer in a folder, by default the one that TOKENIZER_DIR names. Its size doesn't grow."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame, key: str, text: str, tokenizer: str) -> DataFrame:
    """Tokenize every row's whole text, end it with END_OF_DOCUMENT, and pack all tokens into sequences.

    One row per piece: ``key``, ``start`` and ``length`` within its document, ``tokens`` (unsigned 32-bit, little
    endian), ``doc_tokens``, ``sequence_id`` and ``offset`` there. Null and empty texts have one token, the end. A
    sequence that isn't full is to be padded up to CAPACITY. Repeated rows are packed each for itself.
    """
    share_package(docs.sparkSession)
    names = [key, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType(
        [docs.schema[key], *(T.StructField(n, T.BinaryType() if n == "tokens" else T.LongType()) for n in names[1:])]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.of(tokenizer)
        sequences = Sequences(TaskContext.get().partitionId() << 32)
        end = np.array([END_OF_DOCUMENT], np.int32)
        types = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            types = [batch.column(0).type, *(pa.binary() if n == "tokens" else pa.int64() for n in names[1:])]
            keys = iter(batch.column(0).to_pylist())
            for group in groups((value.as_py() for value in batch.column(1)), AT_ONCE):
                rows = []
                for ids in words.encode(group):
                    rows += sequences.add(next(keys), np.concatenate([ids, end]).astype("<u4"))
                yield batch_of(rows)
        words.tokens.forget()
        if types:
            yield batch_of(list(sequences.finish()))

    return docs.select(key, text).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all of ``documents``; per piece, where it lies and a checksum of its tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), "doc_id", "text", read_tokenizer(tokenizer_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
