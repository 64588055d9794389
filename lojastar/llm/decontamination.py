"""Test items of benchmarks found inside training documents.

Items are much shorter than most documents, so what counts is how much of an
item a document contains. Items are partitioned by size. Each partition has its
own sketch length: the smallest shingle hashes of an item, so many that a
document which contains the wanted share of it must hold at least one of them.
Documents that hold none are passed over; the others are verified against all
shingles of the item. An item of under five words is searched for as one run of
its own length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.hashing import run_hashes, word_hashes

SHINGLE_WORDS = 5
#: Items that are searched at once. More items take more passes, not more memory.
BLOCK_ITEMS = 50_000
NOT_WORDS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """The words of a text in lower case, without punctuation."""
    return NOT_WORDS.sub(" ", (text or "").lower())


def runs(words: list[str], size: int) -> set[str]:
    """All runs of size words."""
    return {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def shingles(words: list[str]) -> set[str]:
    """All runs of five words; a shorter text is one run."""
    return runs(words, min(SHINGLE_WORDS, len(words))) if words else set()


@dataclass
class Items:
    """A block of test items, ready to be searched for in documents."""

    ids: list[int | None]
    shingles: list[set[str]]
    #: For each length of runs: the sketch hashes of its items, sorted, and the item of each hash.
    sketches: dict[int, tuple[np.ndarray, np.ndarray]]
    share: float
    short_inside: bool  # whether items of under five words count inside longer texts

    def contained(self, text: str | None) -> list[tuple[int | None, float]]:
        """Items of which the text holds at least the wanted share, with that share."""
        normal = plain(text)
        words = word_hashes(normal)
        found = []
        for size, (hashes, owners) in self.sketches.items():
            if len(words) < size or (size < SHINGLE_WORDS and len(words) > size and not self.short_inside):
                continue
            own = run_hashes(words, size)
            places = np.searchsorted(hashes, own)
            hit = hashes[np.minimum(places, len(hashes) - 1)] == own
            if not hit.any():
                continue
            met = np.unique(own[hit])
            starts, ends = np.searchsorted(hashes, met), np.searchsorted(hashes, met, "right")
            candidates = {int(o) for a, b in zip(starts, ends) for o in owners[a:b]}
            held = runs(normal.split(), size)
            found += [(i, len(self.shingles[i] & held) / len(self.shingles[i])) for i in candidates]
        return [(self.ids[i], share) for i, share in sorted(found) if share >= self.share]


def prepared(ids: list[int | None], texts: list[str | None], share: float, short_inside: bool = True) -> Items:
    """Sketch test items, partitioned by size. Items without words are never found."""
    split = [shingles(plain(text).split()) for text in texts]
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for size in {len(own).bit_length() for own in split} - {0}:
        # Of n shingles at most n * (1 - share) may be missing, here for the largest n.
        length = int(((1 << size) - 1) * (1 - share) + 1e-9) + 1
        for i, own in enumerate(split):
            if len(own).bit_length() == size:
                words = word_hashes(plain(texts[i]))
                run = min(SHINGLE_WORDS, len(words))
                sketch = np.unique(run_hashes(words, run))[:length]
                parts.setdefault(run, []).append((sketch, np.full(len(sketch), i)))
    sketches = {}
    for run, pairs in parts.items():
        together, whose = (np.concatenate(column) for column in zip(*pairs))
        order = np.argsort(together, kind="stable")
        sketches[run] = together[order], whose[order]
    return Items(ids, split, sketches, share, short_inside)


def leaked_items(items: DataFrame, share: float = 0.8, short_inside: bool = True) -> Column:
    """An array column over a documents table's text: the items that each text contains.

    Elements are structs of item_id and containment. Without short_inside an item
    of under five words is found only in a text of the same words. The items reach the
    executors in blocks of bounded size, each searched for in all documents.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    n_blocks = -(-items.count() // BLOCK_ITEMS) or 1
    kind = "array<struct<item_id: bigint, containment: double>>"
    found = F.array().cast(kind)
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).toArrow()
        own = prepared(block["item_id"].to_pylist(), block["text"].to_pylist(), share, short_inside)
        found = F.concat(found, search(items.sparkSession.sparkContext.broadcast(own), kind))
    return found


def search(block, kind: str) -> Column:
    arrow = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))

    def rule(texts: pa.Array) -> pa.Array:
        found = [block.value.contained(text) for text in texts.to_pylist()]
        return pa.array([[{"item_id": i, "containment": s} for i, s in own] for own in found], arrow)

    return F.arrow_udf(rule, kind)(F.col("text").cast("string"))


def leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment of every test item that a document contains.

    A null or empty text contains nothing. An item of under five words is
    contained where its words follow each other. Repeated rows of either table
    repeat pairs.
    """
    found = docs.select("doc_id", F.explode(leaked_items(items, share)).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.containment")


def drop_leaks(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """The rows of docs that contain no test item, with all their columns.

    An item of under five words drops only texts of the same words: inside longer
    texts such words are ordinary language, and "yes" would drop most of a corpus.
    """
    return docs.where(F.size(leaked_items(items, share, short_inside=False)) == 0)
