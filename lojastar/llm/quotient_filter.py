"""Counting quotient filters: exact counters of many integer keys in little room.

An invertible permutation spreads the keys evenly over all integers of their
width. The leading bits of a permuted key, its quotient, are not stored: the
filter holds how many keys each quotient has, and for each key the bits that are
left, in order. Since nothing is cut off, the keys come back exactly.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np

FACTORS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Counts from here on stand in a list of their own.
LARGE = 255


def permuted(keys: np.ndarray, bits: int, back: bool = False) -> np.ndarray:
    """The permutation of all integers of so many bits, or its inverse."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in FACTORS[::-1] if back else FACTORS:
        if back:
            keys = keys ^ (keys >> half)
            keys = keys * np.uint64(pow(factor, -1, 1 << 64)) & mask
        else:
            keys = keys * np.uint64(factor) & mask
            keys = keys ^ (keys >> half)
    return keys


class QuotientFilter(NamedTuple):
    """Sorted permuted keys of so many bits with their counts."""

    bits: int
    runs: np.ndarray  # keys of each quotient
    remainders: np.ndarray  # their other bits, as few bytes as these need
    counts: np.ndarray  # one byte for each key
    large: np.ndarray  # the counts that a byte can't hold

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """A filter of distinct sorted permuted keys."""
        rest = max(bits - len(keys).bit_length(), 0)
        runs = np.bincount((keys >> np.uint64(rest)).astype(np.int64))
        remainders = keys & np.uint64((1 << rest) - 1)
        as_bytes = remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
        return cls(
            bits,
            runs.astype(np.min_scalar_type(runs.max(initial=0))),
            as_bytes.copy(),
            np.minimum(counts, LARGE).astype(np.uint8),
            counts[counts >= LARGE],
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The permuted keys in order, with their counts."""
        rest = max(self.bits - len(self.counts).bit_length(), 0)
        as_bytes = np.zeros((len(self.counts), 8), np.uint8)
        as_bytes[:, : self.remainders.shape[1]] = self.remainders
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        counts = self.counts.astype(np.int64)
        counts[counts == LARGE] = self.large
        return quotients << np.uint64(rest) | as_bytes.view("<u8").ravel(), counts

    def dumps(self) -> bytes:
        return pickle.dumps(tuple(self), protocol=5)

    @classmethod
    def loads(cls, data: bytes) -> QuotientFilter:
        return cls(*pickle.loads(data))


def merged(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All permuted keys of some filters once and in order, their summed counts, and the place of each entry.

    Entries are those of the first filter, then those of the second, and so on.
    """
    keys, counts = (np.concatenate(x) for x in zip(*(own.items() for own in filters)))
    order = np.argsort(keys, kind="stable")  # merges runs that are in order already
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    sums = np.add.reduceat(counts[order], firsts) if len(firsts) else counts
    return ordered[firsts], sums, places
