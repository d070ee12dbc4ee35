"""Turning batches of texts into arrays of token ids, one white-space separated part of a text at a time.

Both tokenizers split texts so that no token spans the white space between two
words. The ids of a part are therefore the same wherever it occurs, and each
distinct part is tokenized once per worker instead of once per occurrence.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: The characters with Unicode's property White_Space, for use inside a character class.
WHITE = "\t-\r \x85\xa0  -     　"
#: Bytes that a memory of encoded parts may take before it starts afresh. It saves time only and never changes a result.
REMEMBERED = 48 << 20
#: What an entry takes besides the characters of its part and its ids.
ENTRY = 200
#: Characters of text cut into parts at a time, which bounds a worker's memory.
AT_ONCE = 500_000


class Memory(dict[str, bytes]):
    """Token ids of parts that were encoded before."""

    def __init__(self, limit: int = REMEMBERED):
        self.limit, self.size = limit, 0

    def recall(self, parts: Iterable[str], encode_parts: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """Ids of each of these distinct parts, encoding those that are not remembered. All are remembered afterwards."""
        if self.size > self.limit:
            self.forget()
        parts = list(parts)
        known = list(map(self.get, parts))
        new = [i for i, ids in enumerate(known) if ids is None]
        for i, ids in zip(new, encode_parts([parts[i] for i in new]), strict=True):
            known[i] = self[parts[i]] = ids
            self.size += ENTRY + len(parts[i]) + len(ids)
        return known

    def forget(self) -> None:
        self.clear()
        self.size = 0


def pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def groups(texts: Iterable[str | None], at_once: int = AT_ONCE) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; null becomes empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= at_once:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(
    texts: list[str],
    cut: Callable[[str], list[str]],
    encode_parts: Callable[[list[str]], Iterable[bytes]],
    memory: Memory,
) -> list[np.ndarray]:
    """Token ids of each text: those of its parts, one after the other."""
    parts = [cut(text) for text in texts]
    memory.recall(set().union(*parts), encode_parts)
    return [np.frombuffer(b"".join(map(memory.__getitem__, own)), np.int32) for own in parts]


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.empty(0, np.int32))


def unpacked(packed: list[bytes]) -> pa.ListArray:
    """What pack_ids made of each list of ids, as lists again."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum(np.fromiter(map(len, packed), np.int32, len(packed)) // 4, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def numbered(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """The lists with a number for each value, and the distinct values by number."""
    values = lists.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, values.indices), values.dictionary


def joined(numbers: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each list of numbers, the lists of these numbers one after the other."""
    taken = lists.take(numbers.values)
    return pa.ListArray.from_arrays(taken.offsets.take(numbers.offsets), taken.values)
