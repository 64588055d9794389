"""Removal of long passages that repeat across documents.

Runs of words (k-mers) are the edges of a de Bruijn graph. Of all windows of
the searched length, each belongs to the k-mer with the smallest hash inside
it, so only those k-mers are looked at. Windows in a row that belong to the same
k-mer are compacted into one path. Where a path repeats as a whole, one
comparison settles all its windows. Where a k-mer branches into several paths,
the source coordinates of one document for each path lead back to the text,
and its windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import NO_ID, arrow_schema, ddl, identified
from lojastar.llm.hashing import mixed, run_hashes, word_hashes

WINDOW_WORDS = 50
KMER_WORDS = 20

#: Rows on the way to the task that compares them. Settled spans have no kmer.
SENT = {
    "range": "int",
    "kmer": "bigint",
    "path": "bigint",
    "order_id": "bigint",
    "text_hash": "bigint",
    "start": "int",
    "size": "int",
}
#: Spans of windows: to be removed, or to be looked up if they have a kmer.
SPANS = {"kmer": "bigint", "order_id": "bigint", "text_hash": "bigint", "start": "int", "size": "int"}


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every width consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def paths(text: str | None, window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """kmer, path hash, first window and number of windows of every path of a text."""
    words = word_hashes(text or "")
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    kmers = run_hashes(words, kmer)
    places = np.arange(len(kmers), dtype=np.uint64)
    order = kmers >> np.uint64(32) << np.uint64(32) | places  # the leftmost of equal hashes
    owner = window_minima(order, window - kmer + 1) & np.uint64(0xFFFFFFFF)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    sizes = np.diff(np.r_[starts, len(owner)])
    windows = run_hashes(words, window, seed=1)
    # The first and the last window overlap, so they and their distance fix all words between.
    both = mixed(windows[starts]) * np.uint64(3) + windows[starts + sizes - 1] + sizes.astype(np.uint64)
    return kmers[owner[starts].astype(np.int64)], mixed(both), starts, sizes


def sent_on(
    kmers: np.ndarray, found: np.ndarray, document: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
    order_ids: np.ndarray, text_hashes: np.ndarray, n_ranges: int,
) -> pa.RecordBatch:
    """Rows of one batch for the tasks that compare paths.

    document numbers the rows of the batch by ascending identity. Of equal paths
    only those of the first doc_id need comparing; the others are settled here, joined into long spans. So a passage that stands in a large
    part of all documents costs few rows.
    """
    order = np.lexsort((starts, document, found, kmers))
    kmers, found, document, starts, sizes = (
        x[order] for x in (kmers, found, document, starts, sizes)
    )
    new = np.r_[True, (kmers[1:] != kmers[:-1]) | (found[1:] != found[:-1])][: len(kmers)]
    first = document[np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else document
    same_id = np.searchsorted(order_ids, order_ids)  # the first row with each row's doc_id
    later = same_id[document] != same_id[first]
    d, s, e = document[later], starts[later], (starts + sizes)[later]
    order = np.lexsort((s, d))
    d, s, e = d[order], s[order], e[order]
    begins = np.r_[True, (d[1:] != d[:-1]) | (s[1:] > e[:-1])][: len(d)]
    ends = np.r_[begins[1:], True][: len(d)]
    owner = np.r_[document[~later], d[begins]]
    n_open, n_settled = int((~later).sum()), int(begins.sum())
    ranges = np.r_[
        # Chosen kmers have small hashes; mixed again they spread evenly.
        (mixed(kmers[~later]) >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32),
        (d[begins] % n_ranges).astype(np.uint64),
    ]
    settled = np.r_[np.zeros(n_open, bool), np.ones(n_settled, bool)]
    columns = [
        pa.array(ranges.astype(np.int32)),
        pa.array(np.r_[kmers[~later], np.zeros(n_settled, np.uint64)].view(np.int64), mask=settled),
        pa.array(np.r_[found[~later], np.zeros(n_settled, np.uint64)].view(np.int64)),
        pa.array(order_ids[owner]),
        pa.array(text_hashes[owner]),
        pa.array(np.r_[starts[~later], s[begins]].astype(np.int32)),
        pa.array(np.r_[sizes[~later], (e[ends] - s[begins])].astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=arrow_schema(SENT))


def by_identity(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.sort_by([("order_id", "ascending"), ("text_hash", "ascending")])


def joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The arrays of all parts end to end, with the number of each row's part as third."""
    lengths = [len(part[0]) for part in parts]
    kmers, found, starts, sizes = (np.concatenate(x) for x in zip(*parts))
    return kmers, found, np.repeat(np.arange(len(parts)), lengths), starts, sizes


def compared(rows: DataFrame, n_ranges: int) -> DataFrame:
    """Spans to remove, and with a kmer those to look up, from rows of SENT.

    Within a path everything but its first document is removed. First
    documents are looked up if their kmer has another path.
    """
    schema = arrow_schema(SPANS)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kmer = path = first = None
        branched, held = False, []
        for batch in batches:
            out = []
            for own, own_path, order_id, text_hash, start, size in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                document = (order_id, text_hash)  # compared by doc_id alone
                if own is None:
                    out.append((None, *document, start, size))
                    continue
                row = (own, *document, start, size)
                if own != kmer:
                    kmer, path, first, branched, held = own, own_path, order_id, False, [row]
                elif own_path == path:
                    if order_id != first:
                        out.append((None, *document, start, size))
                    else:
                        (out if branched else held).append(row)
                else:
                    path, first, branched = own_path, order_id, True
                    out += [*held, row]
                    held = []
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, schema)],
                schema=schema,
            )

    return (
        rows.repartitionById(n_ranges, "range")
        .drop("range")
        .sortWithinPartitions("kmer", "path", "order_id", "text_hash", "start")
        .mapInArrow(follow, ddl(SPANS))
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """order_id, text_hash, start and size of all spans of windows that an earlier document has.

    docs comes from identified(). A window of words repeats if its exact
    sequence also starts in a document with a smaller doc_id. start counts
    words from 0, size counts windows.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(by_identity, batches):
            if batch.num_rows:
                parts = [paths(text, window, kmer) for text in batch["text"].to_pylist()]
                ids = (batch[name].to_numpy() for name in ("order_id", "text_hash"))
                yield sent_on(*joined(parts), *ids, n_ranges)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(by_identity, batches):
            parts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                windows = run_hashes(word_hashes(text), window, seed=1)
                sizes = np.array([span["size"] for span in spans])
                starts = np.repeat([span["start"] for span in spans], sizes)
                starts += np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kmers = np.repeat(np.array([span["kmer"] for span in spans], np.int64), sizes)
                parts.append((windows[starts], kmers.view(np.uint64), starts, np.ones_like(starts)))
            if parts:
                ids = (batch[name].to_numpy() for name in ("order_id", "text_hash"))
                yield sent_on(*joined(parts), *ids, n_ranges)

    texts = docs.select("order_id", "text_hash", "text")
    found = compared(texts.mapInArrow(send_paths, ddl(SENT)), n_ranges).checkpoint()
    branches = (
        found.where("kmer IS NOT NULL")
        .groupBy("order_id", "text_hash")
        .agg(F.collect_list(F.struct("kmer", "start", "size")).alias("spans"))
    )
    looked_up = texts.join(branches, ["order_id", "text_hash"]).mapInArrow(send_windows, ddl(SENT))
    settled = found.where("kmer IS NULL").union(compared(looked_up, n_ranges).where("kmer IS NULL"))
    return settled.drop("kmer")


def without_windows(text: str | None, spans: list[dict] | None, window: int) -> tuple[str, int, int]:
    """The words outside all given windows joined by spaces, all words, and those removed."""
    words = (text or "").encode().split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, [span["start"] for span in spans], 1)
    np.add.at(edges, [span["start"] + span["size"] - 1 + window for span in spans], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
    return b" ".join([words[i] for i in kept]).decode(), len(words), len(words) - len(kept)


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS
) -> DataFrame:
    """doc_id and text of every document without the passages that earlier ones hold.

    Removes each word in a window of so many words that also starts in a
    document with a smaller doc_id; documents are compared as they come in, not
    as they are left. Returns doc_id, text, n_words (before) and n_removed for
    each row; the words that stay are joined by one space. Null texts count as
    empty. Documents without doc_id come before all others. Rows that share a
    doc_id, repeated ones among them, take nothing from each other.
    """
    texts = identified(docs).select("order_id", "text_hash", "text")
    spans = (
        repeated_windows(texts, window, kmer)
        .groupBy("order_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )

    def apply(own: pa.Array, found: pa.Array) -> pa.Array:
        left = [without_windows(t, s, window) for t, s in zip(own.to_pylist(), found.to_pylist())]
        kinds = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        columns = [pa.array([row[i] for row in left], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, names=list(kinds))

    apply = F.arrow_udf(apply, "text string, n_words bigint, n_removed bigint")
    return (
        texts.join(spans, ["order_id", "text_hash"], "left")
        .select(F.nullif("order_id", F.lit(NO_ID)).alias("doc_id"), apply("text", "spans").alias("left"))
        .select("doc_id", "left.text", "left.n_words", "left.n_removed")
    )


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, those removed and a digest of the text that is left."""
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
