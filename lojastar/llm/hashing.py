"""Hashes of the words of a text and of all runs of words, computed in numpy."""

from __future__ import annotations

import numpy as np

#: Space and the control characters from tab to carriage return separate words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

BASE, SEED = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1
#: Powers of BASE: LOW holds the first 4096, HIGH every 4096th.
LOW = np.array([pow(BASE, i, 1 << 64) for i in range(4096)], np.uint64)
HIGH = np.array([pow(BASE, i << 12, 1 << 64) for i in range(4096)], np.uint64)
#: Texts are hashed in pieces of about so many bytes.
PIECE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(SEED)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    separators = SEPARATORS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(np.r_[True, separators, True]))
    return edges[::2], edges[1::2]


def piece_hashes(data: bytes) -> np.ndarray:
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    powers = LOW[inside & 4095]
    if sizes.max() > 4096:
        powers *= HIGH[inside >> 12 & 4095]
    values = np.frombuffer(data, np.uint8)
    values = values[~SEPARATORS[values]].astype(np.uint64) + np.uint64(1)
    return mixed(np.add.reduceat(values * powers, firsts) + sizes.astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order."""
    data, found, start = text.encode(), [], 0
    while len(data) - start > PIECE:
        end = max(data.rfind(s, start, start + PIECE) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if end < start:  # one very long word
            break
        found.append(piece_hashes(data[start : end + 1]))
        start = end + 1
    found.append(piece_hashes(data[start:] if start else data))
    return np.concatenate(found) if len(found) > 1 else found[0]


def run_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of size consecutive words.

    Built from runs of half the length, so that long runs cost few steps.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    base = (BASE * (2 * seed + 3) + 2 * seed) & MASK | 1
    done, left, power = None, size, 1  # words hashed so far; power: words in each run of part
    part = mixed(words ^ np.uint64(seed)) if seed else words
    covered = 0
    while left:
        if left & 1:
            if done is None:
                done = part
            else:
                n = min(len(done), len(part) - covered)
                done = done[:n] + np.uint64(pow(base, covered, 1 << 64)) * part[covered : covered + n]
            covered += power
        left >>= 1
        if left:
            part = part[:-power] + np.uint64(pow(base, power, 1 << 64)) * part[power:]
            power *= 2
    return mixed(done[: len(words) - size + 1])


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Hashes of all runs of size words; a shorter text is one run, one without words none."""
    words = word_hashes(text)
    return run_hashes(words, min(size, len(words))) if len(words) else words
