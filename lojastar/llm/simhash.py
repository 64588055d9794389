"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

Each inner node of a tree splits fingerprints by their Hamming distance to a
vantage point. Fingerprints outside a split but within the searched distance
of its boundary go to both sides, so by the triangle inequality every pair
that is close enough meets in a leaf. The upper levels, fitted on a sample,
divide all fingerprints into shards; each shard builds the rest of its tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl, identified, map_columns, order_id
from lojastar.llm.components import connected_components

#: Distinct fingerprints in a shard, and how many of the sample fit one of its branches.
SHARD_SIZE = 30_000
SAMPLE_PER_SHARD = 60
#: A leaf compares all its fingerprints with each other.
LEAF_SIZE = 1024
#: Shingles counted at once, which bounds the memory of long texts.
PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned SimHash of all shingles of a text, repeats included, A-Z in lower case.

    A bit is set if it is set in over half the XXH64 hashes (seed 42). A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), PIECE):
        bits = np.unpackbits(np.array(hashes[start : start + PIECE], ">u8").view(np.uint8))
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """order_id, text_hash, doc_id and fingerprint (as a signed bigint) of every row."""

    def rule(order_ids: list, text_hashes: list, doc_ids: list, texts: list) -> list:
        prints = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
        return [order_ids, text_hashes, doc_ids, pa.array(prints.view(np.int64))]

    fields = dict.fromkeys(("order_id", "text_hash", "doc_id", "fingerprint"), "bigint")
    return map_columns(identified(docs), fields, rule)


def split_radius(distances: np.ndarray, bits: int) -> int | None:
    """The radius whose two overlapping sides are smallest, None if neither side shrinks."""
    below = np.cumsum(np.bincount(distances, minlength=65 + bits))
    inside, outside = below[bits:], below[-1] - below[: len(below) - bits]
    best = int(np.argmin(inside.astype(float) ** 2 + outside.astype(float) ** 2))
    return best if max(inside[best], outside[best]) <= 0.9 * len(distances) else None


@dataclass
class Tree:
    """Upper levels of a vantage-point tree; node i has the children 2i+1 and 2i+2."""

    points: dict[int, np.uint64]
    radii: dict[int, int]
    bits: int

    def shards(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of the fingerprints that belong to it."""
        waiting = [(0, np.arange(len(prints)))]
        while waiting:
            node, own = waiting.pop()
            if node not in self.points:
                yield node, own
            elif len(own):
                distances = np.bitwise_count(prints[own] ^ self.points[node])
                radius = self.radii[node]
                waiting.append((2 * node + 1, own[distances <= radius + self.bits]))
                waiting.append((2 * node + 2, own[distances > radius]))


def grow(sample: np.ndarray, levels: int, bits: int) -> Tree:
    """Fit up to so many levels on a sample of fingerprints."""
    tree, waiting = Tree({}, {}, bits), [(0, sample, levels)]
    while waiting:
        node, own, left = waiting.pop()
        if not left or len(own) < SAMPLE_PER_SHARD:
            continue
        point = own[len(own) // 2]
        distances = np.bitwise_count(own ^ point)
        radius = split_radius(distances, bits)
        if radius is not None:
            tree.points[node], tree.radii[node] = point, radius
            waiting.append((2 * node + 1, own[distances <= radius + bits], left - 1))
            waiting.append((2 * node + 2, own[distances > radius], left - 1))
    return tree


def leaf_links(own: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a leaf within bits of each other.

    A group gets a link from each member to the first one, not all its pairs.
    """
    if len(own) <= LEAF_SIZE:
        near = np.bitwise_count(own[:, None] ^ own[None, :]) <= bits
        own = own[near.sum(1) > 1]
    while len(own):
        first, own = own[:1], own[1:]
        front = first
        while len(front) and len(own):
            near = np.zeros(len(own), bool)
            for start in range(0, len(own), 1 << 16):
                part = own[start : start + (1 << 16)]
                near[start : start + (1 << 16)] = (
                    np.bitwise_count(part[:, None] ^ front[None, :32]) <= bits
                ).any(1)
            reached, own = own[near], own[~near]
            if len(reached):
                yield reached, np.broadcast_to(first, len(reached))
            front = np.concatenate([front[32:], reached])


def near_links(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within one shard, whose tree is built down to its leaves."""
    waiting = [prints]
    while waiting:
        own = waiting.pop()
        if len(own) > LEAF_SIZE:
            distances = np.bitwise_count(own ^ own[len(own) // 2])
            radius = split_radius(distances, bits)
            if radius is not None:
                waiting += [own[distances <= radius + bits], own[distances > radius]]
                continue
        yield from leaf_links(own, bits)


def near_groups(prints: DataFrame, bits: int = 3) -> DataFrame:
    """fingerprint and group of every distinct fingerprint that has another within bits.

    group is the smallest fingerprint (as a signed number) that links lead to.
    """
    distinct = prints.select("fingerprint").distinct()
    n = distinct.count()
    levels = max(0, int(np.ceil(np.log2(max(1, n) / SHARD_SIZE))))
    wanted = SAMPLE_PER_SHARD * 20 << levels
    share = min(1.0, wanted / max(1, n))
    sampled = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = sampled.limit(2 * wanted).toArrow()["fingerprint"].to_numpy() if levels else np.empty(0, np.int64)
    tree = grow(np.sort(sample).view(np.uint64), levels, bits)
    leaves = {leaf: i for i, (leaf, _) in enumerate(tree.shards(sample.view(np.uint64)))}
    shard_fields = {"shard": "int", "fingerprint": "bigint"}
    link_fields = {"a": "bigint", "b": "bigint"}
    shard_schema, link_schema = arrow_schema(shard_fields), arrow_schema(link_fields)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for leaf, places in tree.shards(own.view(np.uint64)):
                shard = np.full(len(places), leaves.get(leaf, 0), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(own[places])], schema=shard_schema
                )

    def to_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(1).to_numpy() for batch in batches]
        if not parts:
            return
        for some, first in near_links(np.concatenate(parts).view(np.uint64), bits):
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.view(np.int64)), pa.array(first.copy().view(np.int64))], schema=link_schema
            )

    links = (
        distinct.mapInArrow(to_shards, ddl(shard_fields))
        .repartitionById(max(1, len(leaves)), "shard")
        .mapInArrow(to_links, ddl(link_fields))
    )
    return connected_components(links).toDF("fingerprint", "group")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row for each row of docs with its fingerprint and group of near duplicates.

    Documents are linked if their fingerprints differ in at most bits bits, and
    share a group if links lead from one to the other. first_id and first_hash
    identify the group's first document by doc_id, component_id is its doc_id
    (null only if no document of the group has one). Null and empty texts have
    fingerprint 0 and link like any other.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    groups = near_groups(prints, bits)
    firsts = prints.groupBy("fingerprint").agg(
        F.min(F.struct("order_id", "text_hash")).alias("first"), F.min("doc_id").alias("component_id")
    )
    grouped = firsts.join(groups, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    merged = grouped.groupBy("group").agg(
        F.min("first").alias("first"), F.min("component_id").alias("component_id")
    )
    named = grouped.select("fingerprint", "group").join(merged, "group")
    return prints.join(named, "fingerprint").select(
        "order_id",
        "text_hash",
        "doc_id",
        "fingerprint",
        F.col("first.order_id").alias("first_id"),
        F.col("first.text_hash").alias("first_hash"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Rows of docs that are the first document of their group, each once, all columns."""
    found = near_duplicates(docs.select("doc_id", "text"), shingle, bits)
    firsts = (
        found.where("order_id = first_id AND text_hash = first_hash")
        .select(F.col("order_id").alias("_order_id"), F.col("text_hash").alias("_text_hash"))
        .distinct()
    )
    keyed = docs.withColumns({"_order_id": order_id(), "_text_hash": F.xxhash64("text")})
    kept = keyed.join(firsts, ["_order_id", "_text_hash"], "left_semi")
    return kept.dropDuplicates(["_order_id", "_text_hash"]).drop("_order_id", "_text_hash")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and its group's smallest doc_id."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
