"""Document fingerprints that keep every shingle hash below a fixed threshold.

All documents share one threshold, so that sketches can be merged and compared
however unequal the documents are. A document with few hashes below it keeps
its smallest ones instead, up to a fixed number. Every sketch is then complete
up to a limit that follows from its own content, and two sketches are compared
below the smaller limit.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl, identified
from lojastar.llm.hashing import shingle_hashes

SHINGLE_WORDS = 5
#: Hashes are 32 bits long; one in 16 lies below the threshold.
THRESHOLD = (1 << 32) // 16
#: A document keeps at least so many hashes, or all that it has.
LEAST = 128


def sketch(text: str | None) -> np.ndarray:
    """The sorted hashes that a text keeps; none if it has no words."""
    hashes = np.unique((shingle_hashes(text or "", SHINGLE_WORDS) >> np.uint64(32)).astype(np.uint32))
    return hashes[: max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def limit(one: np.ndarray) -> int:
    """A sketch holds every hash of its document below this value."""
    if len(one) < LEAST:
        return 1 << 32
    return max(THRESHOLD, int(one[-1]) + 1)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two documents taken together."""
    together = np.union1d(one, other)
    together = together[: np.searchsorted(together, min(limit(one), limit(other)))]
    return together[: max(LEAST, int(np.searchsorted(together, THRESHOLD)))]


def shared(one: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """Hashes in both, in the first and in the second, as far as both are complete."""
    end = min(limit(one), limit(other))
    one, other = one[: np.searchsorted(one, end)], other[: np.searchsorted(other, end)]
    return len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    both, first, second = shared(one, other)
    return both / (first + second - both) if first + second else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the first document's shingles that the second holds."""
    both, first, _ = shared(part, whole)
    return both / first if first else 1.0


def written(one: np.ndarray) -> str:
    return base64.b64encode(one.astype("<u4").tobytes()).decode()


def parsed(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_next(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Documents in ranges of descending doc_id, each range followed by the next document.

    Columns: range, guest (true for the first document of the next range),
    order_id, text_hash, doc_id, text. After the last document comes the
    first. Ranges end at quantiles of doc_id, so they hold similar numbers of
    rows whatever the ids; only the ids at their ends reach the driver.
    """
    rows = identified(docs)
    shares = [i / n_ranges for i in range(1, n_ranges + 1)]
    found = rows.agg(F.percentile_approx("order_id", shares, 20 * n_ranges), F.max("order_id")).first()
    ends = np.unique(np.array([*(found[0] or []), *found[1:]] if found[0] else [], np.int64))

    def ranges(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(ends, ids := ids.to_numpy())
        last = ends[own] == ids  # it also follows the range above, or all
        return pa.array([[o, (o + 1) % len(ends)] if x else [o] for o, x in zip(own.tolist(), last)])

    places = F.arrow_udf(ranges, "array<bigint>")(F.col("order_id"))
    return (
        rows.select(F.posexplode(places).alias("guest", "range"), *rows.columns)
        .withColumn("guest", F.col("guest") == 1)
        .repartitionById(max(1, len(ends)), F.col("range").cast("int"))
        .sortWithinPartitions("range", "guest", F.desc("order_id"), "text_hash")
        .select("range", "guest", "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """text with its last third replaced by as much of the beginning of following."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprint_report(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with two likenesses.

    The copy's last third gives way to the beginning of the next document by
    descending doc_id (after the last: the first). near_edited compares the
    document with its copy, near_next with the next document. A null text
    counts as empty. Documents without doc_id come last; among equal ids the
    order follows a hash of the text. Each input row gives one row.
    """
    n_ranges = n_ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = {
        "doc_id": "bigint",
        "n_chars": "bigint",
        "edited_text": "string",
        "fingerprint": "string",
        "edited_fingerprint": "string",
        "near_edited": "double",
        "near_next": "double",
    }
    schema = arrow_schema(fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the document that still waits for its next one
        for batch in batches:
            rows = []
            for place, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = sketch(text)
                if before and before[0] == place:
                    _, old_id, old, old_sketch = before
                    copy = edited(old, text)
                    changed = sketch(copy)
                    near = likeness(old_sketch, changed), likeness(old_sketch, own)
                    rows.append((old_id, len(old), copy, written(old_sketch), written(changed), *near))
                before = None if guest else (place, doc_id, text, own)
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
            )

    compared = with_next(docs, n_ranges).mapInArrow(compare, ddl(fields))
    return compared.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed(
        "edited_text", "edited_sha256"
    )
