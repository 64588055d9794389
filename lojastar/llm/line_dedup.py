"""Removal of lines that many documents share.

Line hashes are partitioned by range and sorted by hash, document (largest
first) and position. One pass over each range keeps the first document of
every hash and marks the lines of all others. The result is a compressed keep
bitmap for each document that loses lines, not text.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl, identified, map_columns, order_id

#: Stripped from both ends of a line before lines are compared.
MARGIN = " \t\n\v\f\r"


def line_hash(line: str, shortest: int) -> bytes | None:
    """128-bit hash of a line without its margins, A-Z in lower case; None if too short."""
    line = line.strip(MARGIN)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= shortest else None


def hashed_lines(docs: DataFrame, n_ranges: int, shortest: int, spread: int) -> DataFrame:
    """One row for each document and line hash, with the positions of its lines.

    Within a batch, a line found in at least spread documents is sent on for the
    largest of them only, marked as common. The lines of the others are decided:
    they go on without a hash. So a line that stands in a large part of all
    documents costs one row in each batch.
    """
    fields = {
        "range": "int",
        "hash": "binary",
        "order_id": "bigint",
        "text_hash": "bigint",
        "common": "boolean",
        "positions": "array<int>",
    }

    def rule(order_ids: list, text_hashes: list, texts: list) -> list:
        found: dict[bytes, dict[tuple[int, int], list[int]]] = defaultdict(dict)
        for document, text in zip(zip(order_ids, text_hashes), texts):
            own = defaultdict(list)
            for position, line in enumerate((text or "").split("\n")):
                if hashed := line_hash(line, shortest):
                    own[hashed].append(position)
            for hashed, positions in own.items():
                found[hashed][document] = positions
        rows, decided = [], defaultdict(list)
        for hashed, documents in found.items():
            place = int.from_bytes(hashed[:4]) * n_ranges >> 32
            common = len(documents) >= spread
            if common:
                largest = max(documents)
                for document, positions in documents.items():
                    if document != largest:
                        decided[document] += positions
                documents = {largest: documents[largest]}
            rows += [(place, hashed, *d, common, positions) for d, positions in documents.items()]
        rows += [(d[1] % n_ranges, None, *d, True, positions) for d, positions in decided.items()]
        return list(zip(*rows)) if rows else [[]] * len(fields)

    return map_columns(identified(docs).select("order_id", "text_hash", "text"), fields, rule)


def repeated_lines(docs: DataFrame, shortest: int = 20, spread: int = 3) -> DataFrame:
    """Keep bitmaps: order_id, text_hash, keep, for each document that loses lines.

    A line of at least shortest characters that stands in at least spread
    documents stays only in the one with the largest doc_id, there in all its
    places. The bits of keep, compressed with zlib, are 1 for lines that stay;
    all lines after the last bit stay.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        hashed_lines(docs, n_ranges, shortest, spread)
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("hash", F.desc("order_id"), F.desc("text_hash"))
        .drop("range")
    )
    fields = {"order_id": "bigint", "text_hash": "bigint", "positions": "array<int>"}
    schema = arrow_schema(fields)

    def drop_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = first = last = None
        seen, is_common, waiting = 0, False, []
        for batch in batches:
            dropped = []
            for hashed, order, text_hash, common, positions in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                row = (order, text_hash, positions)
                if hashed is None:
                    dropped.append(row)
                    continue
                document = (order, text_hash)
                if hashed != current:
                    current, first, last = hashed, document, document
                    seen, is_common, waiting = 1, common, []
                    continue
                seen += document != last
                last, is_common = document, is_common or common or seen >= spread
                if document != first:
                    waiting.append(row)
                if is_common:
                    dropped += waiting
                    waiting = []
            columns = zip(*dropped) if dropped else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
            )

    def bitmaps(order_ids: list, text_hashes: list, positions: list) -> list:
        keeps = []
        for own in positions:
            keep = np.ones(max(own) // 8 * 8 + 8, bool)
            keep[own] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes()))
        return [order_ids, text_hashes, keeps]

    dropped = ordered.mapInArrow(drop_later, ddl(fields)).groupBy("order_id", "text_hash")
    return map_columns(
        dropped.agg(F.flatten(F.collect_list("positions")).alias("positions")),
        {"order_id": "bigint", "text_hash": "bigint", "keep": "binary"},
        bitmaps,
    )


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text that a keep bitmap leaves, its lines before, and those dropped."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    gone = set(np.flatnonzero(bits[: len(lines)] == 0).tolist())
    return "\n".join([x for i, x in enumerate(lines) if i not in gone]), len(lines), len(gone)


def drop_repeated_lines(docs: DataFrame, shortest: int = 20, spread: int = 3) -> DataFrame:
    """All rows and columns of docs, the text without repeated lines, with n_lines and n_dropped.

    A null text is one empty line and becomes an empty text. Rows equal in
    doc_id and text are one document: all keep or lose the same lines. Columns
    named n_lines or n_dropped are replaced.
    """

    def apply(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        kept = [kept_lines(text, keep) for text, keep in zip(texts.to_pylist(), keeps.to_pylist())]
        return pa.StructArray.from_arrays(
            [
                pa.array([k[0] for k in kept], pa.string()),
                pa.array([k[1] for k in kept], pa.int64()),
                pa.array([k[2] for k in kept], pa.int64()),
            ],
            names=["text", "n_lines", "n_dropped"],
        )

    apply = F.arrow_udf(apply, "text string, n_lines bigint, n_dropped bigint")
    bitmaps = repeated_lines(docs, shortest, spread).toDF("_order_id", "_text_hash", "_keep")
    keyed = docs.withColumns({"_order_id": order_id(), "_text_hash": F.xxhash64("text")})
    joined = keyed.join(bitmaps, ["_order_id", "_text_hash"], "left")
    return (
        joined.withColumn("_kept", apply(F.col("text").cast("string"), "_keep"))
        .withColumns({name: F.col("_kept")[name] for name in ("text", "n_lines", "n_dropped")})
        .drop("_order_id", "_text_hash", "_keep", "_kept")
    )


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of the text that is left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
