"""Words of a whole Arrow column of texts, cut and numbered without a Python string for each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are cut in slices of about so many bytes, which bounds the memory for numbers about them.
SLICE_BYTES = 1 << 24

LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))


def byte_set(*members: int | range) -> np.ndarray:
    """A lookup table that holds True for the given bytes."""
    table = np.zeros(256, bool)
    for member in members:
        table[member if isinstance(member, int) else list(member)] = True
    return table


class Words(NamedTuple):
    """The words of some texts, in order."""

    distinct: pa.StringArray  # every word once
    codes: np.ndarray  # for each occurrence, the number of its word in distinct
    rows: np.ndarray  # for each occurrence, the row of its text
    pieces: np.ndarray  # rises where a new text or, after a break, a new piece of it begins


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of bounded text; a longer text has a slice of its own."""
    for batch in batches:
        start = 0
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def runs(*columns: pa.Array) -> np.ndarray:
    """Where runs of equal rows begin in sorted columns, and the end."""
    changed = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for column in columns:
        codes = column.dictionary_encode().indices.to_numpy()
        changed |= codes[1:] != codes[:-1]
    return np.r_[0, np.flatnonzero(changed) + 1, len(columns[0])]


def cut_words(texts: pa.Array, separators: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Cut texts at separator bytes, with A-Z in lower case; null texts have no words.

    separators and breaks are byte tables of ASCII characters; every break is a
    separator too. Adjacent words with equal pieces have no break between them.
    """
    values, offsets = buffers(texts)
    values = np.frombuffer(values.tobytes().translate(LOWER), np.uint8)
    inside = ~separators[values]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(values))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    letters = pa.py_buffer(values[inside])
    places = np.r_[0, np.cumsum(lengths)]
    if places[-1] < 1 << 31:
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places.astype(np.int32)), letters)
    else:
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), letters)
    encoded = words.dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    pieces = rows
    if breaks is not None:
        pieces = rows + np.searchsorted(np.flatnonzero(breaks[values]), starts)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, pieces)


def expanded(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of the given lengths, end to end."""
    firsts = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(firsts - starts, lengths)
