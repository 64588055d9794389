"""Minimal perfect hashing: numbers without gaps for a fixed set of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lojastar.llm.columns import buffers
from lojastar.llm.hashing import mixed

#: Slots for each key that is still without a number.
ROOM = 2
#: For each place in a byte, the places before it.
BEFORE = np.array([(1 << i) - 1 for i in range(8)], np.uint8)


def string_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their places."""
    values, offsets = buffers(words)
    lengths = np.diff(offsets)
    inside = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
    parts = mixed((inside << 8 | values).astype(np.uint64) + np.uint64(seed + 1 << 40))
    sums = np.r_[np.uint64(0), np.cumsum(parts, dtype=np.uint64)]
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + lengths.astype(np.uint64))


class PerfectHash:
    """Gives n distinct 64-bit keys the numbers 0 to n - 1, at about four bits a key.

    Every level spreads the keys that are left over twice as many slots. A key
    alone in its slot keeps it, the others go on to the next level. A key's
    number is the number of kept slots before its own. Keys are not stored, so
    an unknown key gets -1 or the number of another.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        numbered = 0
        while len(keys):
            size = ROOM * len(keys)
            slots = self.slots(keys, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            before = numbered + np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]]
            self.levels.append((size, bits, before.astype(np.uint32)))
            numbered += int(alone.sum())
            keys = keys[~alone[slots]]

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            slots = self.slots(keys[left], level, size)
            own, place = bits[slots >> 3], slots & 7
            kept = (own >> place.astype(np.uint8) & 1).astype(bool)
            found[left[kept]] = (before[slots >> 3] + np.bitwise_count(own & BEFORE[place]))[kept]
            left = left[~kept]
        return found


class WordTable:
    """A fixed set of distinct words, each found through a perfect hash and then compared."""

    def __init__(self, words: pa.Array) -> None:
        self.seed = 0
        while len(np.unique(keys := string_hashes(words, self.seed))) < len(words):
            self.seed += 1  # two words share a hash
        self.hash = PerfectHash(keys)
        order = np.empty(len(words), np.int64)
        order[self.hash.numbers(keys)] = np.arange(len(words))
        #: The words by their numbers.
        self.words = words.take(pa.array(order))

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word, -1 for those not in the table."""
        if not len(self.words) or not len(words):
            return np.full(len(words), -1, np.int64)
        numbers = self.hash.numbers(string_hashes(words, self.seed))
        stored = self.words.take(pa.array(np.maximum(numbers, 0)))
        same = pc.equal(stored, words.cast(stored.type)).to_numpy(zero_copy_only=False)
        return np.where(same, numbers, -1)
