"""How the vocabulary of each source differs from the other sources of its language.

A first pass over the texts finds the terms that enough documents of a language
use. They go into perfect-hash tables of bounded size, which reach every worker.
A second pass finds each word's slot in the tables, compares it with the stored
term and adds to the dense counters of the document's language and source. If the
tables together are too large for a worker, each pass takes as many as fit.

All shares are integers: the additively smoothed share of a term in a group, in
billionths, plus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl
from lojastar.llm.columns import byte_set, cut_words, runs, slices
from lojastar.llm.perfect_hash import WordTable

#: Letters and all characters beyond ASCII form terms.
SEPARATORS = byte_set(range(0x41), range(0x5B, 0x61), range(0x7B, 0x80))
#: A term counts if so many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to every count before shares are computed.
SMOOTHING = 5
#: Terms listed for each source.
TERMS_LISTED = 50

#: Terms in one table, and in all tables that a worker holds at a time.
TABLE_TERMS, PASS_TERMS = 1 << 18, 1 << 21
#: Dense counters that a task holds before it passes their sums on.
COUNTERS = 1 << 23
#: Terms and sources compared in one step.
BLOCK_TERMS, TILE_SOURCES = 1024, 256

COUNTS = {"lang": "string", "source": "string", "term": "string", "n": "bigint"}


def labelled(docs: DataFrame) -> DataFrame:
    """lang, source and text of every document, with nulls as empty text."""
    return docs.select(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text"))
    )


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """lang and term of all terms in at least so many documents of a language."""
    fields = {"lang": "string", "term": "string", "n": "bigint"}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.sort_by("lang")
            edges = runs(part["lang"])
            for start, end in zip(edges, edges[1:]):
                words = cut_words(part["text"].slice(start, end - start), SEPARATORS)
                size = max(len(words.distinct), 1)
                once = np.unique(words.rows * size + words.codes) % size
                counts = np.bincount(once, minlength=len(words.distinct))
                lang = pa.repeat(part["lang"][int(start)], len(counts))
                yield pa.RecordBatch.from_arrays(
                    [lang, words.distinct.cast(pa.string()), pa.array(counts)], schema=arrow_schema(fields)
                )

    found = docs.select("lang", "text").mapInArrow(count, ddl(fields))
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n")


def term_tables(terms: DataFrame, sizes: DataFrame) -> Iterator[dict[str, list[pa.StringArray]]]:
    """The terms of each language in shards of bounded size, as many at a time as one pass takes."""
    parts = F.ceil(F.col("size") / TABLE_TERMS)
    shards = (
        terms.join(sizes, "lang")
        .withColumn("part", F.pmod(F.xxhash64("term"), parts))
        .groupBy("lang", "part")
        .agg(F.collect_list("term").alias("terms"))
    )
    ready: dict[str, list[pa.StringArray]] = {}
    held = 0
    for row in shards.toLocalIterator():
        if held and held + len(row.terms) > PASS_TERMS:
            yield ready
            ready, held = {}, 0
        ready.setdefault(row.lang, []).append(pa.array(row.terms, pa.string()))
        held += len(row.terms)
    yield ready


class Counters:
    """Dense counters of the terms in some tables, one array for each group of documents."""

    def __init__(self, tables: dict[str, list[WordTable]]) -> None:
        self.tables = tables
        self.counts: dict[tuple[str, str], np.ndarray] = {}
        self.held = 0

    def slots(self, lang: str, words: pa.Array) -> np.ndarray:
        """The slot of each word among the counters of its language, -1 for other words."""
        found, first = np.full(len(words), -1), 0
        for table in self.tables[lang]:
            numbers = table.find(words)
            found = np.where(numbers >= 0, numbers + first, found)
            first += len(table.words)
        return found

    def add(self, lang: str, source: str, slots: np.ndarray) -> None:
        size = sum(len(table.words) for table in self.tables[lang])
        if (lang, source) not in self.counts:
            self.counts[lang, source] = np.zeros(size, np.int64)
            self.held += size
        self.counts[lang, source] += np.bincount(slots, minlength=size)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All counts above zero; the counters start anew."""
        for (lang, source), counts in self.counts.items():
            first = 0
            for table in self.tables[lang]:
                own = counts[first : first + len(table.words)]
                used = np.flatnonzero(own)
                columns = [pa.repeat(lang, len(used)), pa.repeat(source, len(used))]
                columns += [table.words.take(pa.array(used)), pa.array(own[used])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema(COUNTS))
                first += len(own)
        self.counts, self.held = {}, 0


def recounted(docs: DataFrame, terms: dict[str, list[pa.StringArray]]) -> DataFrame:
    """lang, source, term and n for all given terms, summed for each task."""
    tables = {lang: [WordTable(shard) for shard in shards] for lang, shards in terms.items()}
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counters(shared.value)
        for part in slices(batches):
            part = part.sort_by([("lang", "ascending"), ("source", "ascending")])
            edges = runs(part["lang"])
            for start, end in zip(edges, edges[1:]):
                lang = part["lang"][int(start)].as_py()
                if lang not in counters.tables:
                    continue
                own = part.slice(start, end - start)
                words = cut_words(own["text"], SEPARATORS)
                slots = counters.slots(lang, words.distinct)[words.codes]
                groups = runs(own["source"])
                places = np.searchsorted(words.rows, groups)
                for row, a, b in zip(groups.tolist(), places, places[1:]):
                    found = slots[a:b]
                    counters.add(lang, own["source"][row].as_py(), found[found >= 0])
                    if counters.held > COUNTERS:
                        yield from counters.rows()
        yield from counters.rows()

    return docs.mapInArrow(count, ddl(COUNTS))


def share(n: str | Column) -> Column:
    """The smoothed share of a term with n of all, in billionths, plus one; size is the number of terms.

    Computed in decimals, since the product may pass 64 bits.
    """
    n = F.col(n) if isinstance(n, str) else n
    product = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    whole = (F.col("all") + SMOOTHING * F.col("size")).cast("decimal(19,0)")
    return F.when(F.col("size") > 0, 1 + F.call_function("div", product, whole)).otherwise(0)


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The sum of all share differences between each source and every other of its language.

    Blocks of terms are compared apart, for tiles of sources, and their sums
    added up. Terms that both sources lack differ by the same amount each, so
    only the terms that one of them has are looked at.
    """
    fields = {"lang": "string", "source": "string", "item": "string", "more": "bigint", "base": "bigint"}
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_TERMS), F.lit(1))
    placed = groups.withColumns({"blocks": blocks, "tile": F.pmod(F.xxhash64("source"), F.col("tiles"))})
    keys = F.explode(
        F.transform(
            F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1),
            lambda other: F.struct(F.least("tile", other).alias("one"), F.greatest("tile", other).alias("two")),
        )
    ).alias("tile_pair")
    columns = ["lang", "block", "tile", "source", "term", "p", "none"]
    own = placed.select("lang", "source", "blocks", "tile", "tiles", "none")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    present = own.withColumn("block", every).withColumns({"p": F.col("none"), "term": F.lit(None).cast("string")})
    counted = shares.select("lang", "source", "term", "p").join(own, ["lang", "source"])
    counted = counted.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    rows = present.select(*columns, "tiles").union(counted.select(*columns, "tiles")).select(*columns, keys)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        one, two = (rows["tile_pair"][0].as_py()[name] for name in ("one", "two"))
        sources = rows["source"].combine_chunks().dictionary_encode()
        terms = rows["term"].combine_chunks().dictionary_encode()
        row = sources.indices.to_numpy()
        column = terms.indices.fill_null(-1).to_numpy()
        n = len(sources.dictionary)
        none, tile = np.zeros(n, np.int64), np.zeros(n, np.int64)
        none[row], tile[row] = rows["none"].to_numpy(), rows["tile"].to_numpy()
        p = np.repeat(none[:, None], len(terms.dictionary), 1)
        p[row[column >= 0], column[column >= 0]] = rows["p"].to_numpy()[column >= 0]
        found = []
        for i in range(n):
            others = np.flatnonzero(tile == (two if tile[i] == one else one))
            others = others[others != i]
            base = np.abs(none[others] - none[i])
            more = np.abs(p[others] - p[i]).sum(1) - p.shape[1] * base
            found.append((np.full(len(others), i), others, more, base))
        a, b, more, base = (np.concatenate(x) for x in zip(*found))
        names = sources.dictionary
        lang = pa.repeat(rows["lang"][0], len(a))
        arrays = [lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(more), pa.array(base)]
        return pa.Table.from_arrays(arrays, schema=arrow_schema(fields))

    sums = rows.groupBy("lang", "block", "tile_pair").applyInArrow(compare, ddl(fields))
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"), F.max("base").alias("base"))
    sizes = groups.select("lang", "source", "size")
    return sums.join(sizes, ["lang", "source"]).withColumn("value", F.col("more") + F.col("size") * F.col("base"))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = TERMS_LISTED) -> DataFrame:
    """Per lang and source: its distance to each other source, and the terms it uses most beyond its language.

    Returns lang, source, part, item, value and rank. Part pair has every other
    source of the language, by falling sum of differences over all frequent
    terms; part term has the terms whose share in the source is above that in
    the whole language, by falling difference, at most so many as listed. Ties
    go by item. Null lang, source and text count as empty; a group without
    frequent terms takes part as one with no counts. Repeated rows count each.
    """
    docs = labelled(docs)
    terms = frequent_terms(docs, least).checkpoint()
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    counts = None
    for tables in term_tables(terms, sizes):
        found = recounted(docs, tables).groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).checkpoint()
        counts = counts.union(found) if counts else found
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = docs.groupBy("lang", "source").agg(F.lit(0).alias("unused")).drop("unused")
    per_lang = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).alias("tiles"))
    groups = (
        groups.join(totals, ["lang", "source"], "left")
        .join(per_lang, "lang")
        .join(sizes, "lang", "left")
        .fillna(0, ["all", "size"])
        .withColumn("none", share(F.lit(0)))
        .checkpoint()
    )
    whole = groups.groupBy("lang").agg(F.sum("all").alias("all"), F.max("size").alias("size"))
    shares = counts.join(groups.select("lang", "source", "all", "size"), ["lang", "source"])
    shares = shares.withColumn("p", share("n")).drop("all", "size")
    pairs = source_distances(shares, groups)

    same_term = Window.partitionBy("lang", "term")
    above = (
        shares.withColumn("n", F.sum("n").over(same_term))
        .join(whole, "lang")
        .withColumn("value", F.col("p") - share("n"))
        .where("value > 0")
    )
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(ranks).alias("rank")]
    pairs = pairs.withColumn("part", F.lit("pair")).select(columns)
    listed_terms = above.withColumns({"part": F.lit("term"), "item": F.col("term")}).select(columns)
    return pairs.union(listed_terms.where(F.col("rank") <= listed))
