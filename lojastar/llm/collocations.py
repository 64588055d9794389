"""Phrases whose words stand together more often than their parts suggest.

Texts become sequences of word numbers; words too rare for any phrase are gaps.
Phrases are counted by length. One of k words is two overlapping frequent phrases
of k - 1 words, so its key packs their two numbers. Each chunk of text counts its
keys in a counting quotient filter; the filters of all chunks, cut by ranges of
their keys, are merged where Spark brings a range together. The numbers of
frequent phrases go back to the chunks for the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl
from lojastar.llm.columns import byte_set, cut_words, runs, slices
from lojastar.llm.quotient_filter import QuotientFilter, merged, permuted

#: A phrase counts if it occurs so often in its language.
LEAST_COUNT = 100
LONGEST_PHRASE = 5
PHRASES_LISTED = 2000
#: The language of documents without one.
UNDETERMINED = "und"

#: No phrase crosses a break.
BREAKS = byte_set(*b".,;:!?", range(0x0A, 0x0E))
SEPARATORS = BREAKS | byte_set(0x20, 0x09)

#: Words are summed and numbered in so many groups at once.
GROUPS = 1 << 14
#: Keys that one task merges, about; the least number of ranges.
RANGE_KEYS, LEAST_RANGES = 1 << 21, 1 << 5


def packed(values: np.ndarray) -> bytes:
    """An array of 32-bit numbers, compressed."""
    data = values.astype(np.uint32).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint32)


def word_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of text of one language: the distinct words, their counts, and all words as places among them.

    A place one past the last stands between texts and at breaks.
    """
    fields = {
        "chunk": "bigint", "lang": "string", "codes": "binary", "words": "array<string>", "counts": "array<bigint>",
    }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            part = part.sort_by("lang")
            edges = runs(part["lang"])
            for start, end in zip(edges, edges[1:]):
                words = cut_words(part["text"].slice(start, end - start), SEPARATORS, BREAKS)
                n = len(words.distinct)
                new = np.flatnonzero(np.diff(words.pieces)) + 1
                codes = np.insert(words.codes, new, n)
                counts = np.bincount(words.codes, minlength=n)
                columns = [[chunk], [part["lang"][int(start)].as_py()], [packed(codes)]]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow_schema(fields))]
                arrays += [
                    pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), values)
                    for values in (words.distinct.cast(pa.string()), pa.array(counts))
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema(fields))
                chunk += 1

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    return docs.select(lang, F.col("text").cast("string")).mapInArrow(cut, ddl(fields))


def frequent_words(entries: DataFrame, least: int) -> DataFrame:
    """The entries of frequent words with their count a in all chunks and a number id.

    Numbers begin at 1 and have few gaps. One shuffle serves sums and numbers.
    """
    same_word = Window.partitionBy("group", "lang", "word")
    in_order = Window.partitionBy("group").orderBy("lang", "word")
    return (
        entries.withColumn("group", F.pmod(F.xxhash64("lang", "word"), F.lit(GROUPS)))
        .repartition("group")
        .withColumn("a", F.sum("n").over(same_word))
        .where(F.col("a") >= least)
        .withColumn("id", (F.dense_rank().over(in_order) - 1) * GROUPS + F.col("group") + 1)
        .select("chunk", "place", "lang", "word", "a", "id")
    )


def numbered_chunks(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """chunk and ids: every word's number, 0 for rare words and breaks."""
    numbers = words.groupBy("chunk").agg(
        F.collect_list("place").alias("places"), F.collect_list("id").alias("numbers")
    )
    fields = {"chunk": "bigint", "ids": "binary"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                codes = unpacked(batch["codes"][i].as_py())
                ids = np.zeros(int(codes.max()) + 2, np.uint32)
                places = batch["places"][i].values.to_numpy()
                known = places < len(ids)
                ids[places[known]] = batch["numbers"][i].values.to_numpy()[known]
                found.append(packed(ids[codes]))
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], pa.array(found, pa.binary())], schema=arrow_schema(fields)
            )

    joined = chunks.select("chunk", "codes").join(numbers, "chunk").select("chunk", "codes", "places", "numbers")
    return joined.mapInArrow(apply, ddl(fields))


def pair_keys(ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase and the next one both have numbers, and the permuted keys of these pairs."""
    places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    left, right = ids[places].astype(np.uint64), ids[places + 1].astype(np.uint64)
    return places, permuted(left << np.uint64(width) | right, 2 * width)


def merged_counts(chunks: DataFrame, width: int, ranges: int, least: int) -> DataFrame:
    """Count all pairs of neighbours in chunks.

    Rows with a chunk give the numbers of its keys in one range, in order, 0 for
    rare ones. Rows without have the frequent keys of a range and their counts.
    """
    sent = {"range": "int", "chunk": "bigint", "filter": "binary"}
    fields = {"range": "int", "chunk": "bigint", "ids": "binary", "keys": "binary", "counts": "binary"}
    low = 2 * width - ranges.bit_length() + 1
    edges = np.arange(1, ranges, dtype=np.uint64) << np.uint64(low)
    mask = np.uint64((1 << low) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["ids"]):
                keys, counts = np.unique(pair_keys(unpacked(data.as_py()), width)[1], return_counts=True)
                cuts = np.r_[0, np.searchsorted(keys, edges), len(keys)]
                rows = [
                    (i, chunk, QuotientFilter.of(keys[a:b] & mask, counts[a:b], low).dumps())
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if a < b
                ]
                if rows:
                    arrays = [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema(sent))]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema(sent))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        if not rows:
            return
        own = rows[0][0]
        filters = [QuotientFilter.loads(data) for _, _, data in rows]
        keys, counts, places = merged(filters)
        often = counts >= least
        numbers = np.where(often, (np.cumsum(often) - 1) * ranges + own + 1, 0)
        if numbers.max() >> 32:
            raise OverflowError("more than 2 ** 32 frequent phrases of one length")
        whole = permuted(keys[often] | np.uint64(own << low), 2 * width, back=True)
        found = [(own, None, None, whole.tobytes(), counts[often].tobytes())]
        ends = np.cumsum([len(one.counts) for one in filters])
        for (_, chunk, _), ids in zip(rows, np.split(numbers[places], ends[:-1])):
            found.append((own, chunk, packed(ids), None, None))
        arrays = [pa.array(c, f.type) for c, f in zip(zip(*found), arrow_schema(fields))]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema(fields))

    return chunks.mapInArrow(count, ddl(sent)).repartitionById(ranges, "range").mapInArrow(merge, ddl(fields))


def longer_phrases(counted: DataFrame, shorter: DataFrame, width: int, ranges: int) -> DataFrame:
    """The frequent pairs of overlapping phrases as phrases of one word more."""
    fields = {"id": "bigint", "left": "bigint", "right": "bigint", "a": "bigint"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                keys, counts = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)
                ids = np.arange(len(keys)) * ranges + own + 1
                left, right = keys >> np.uint64(width), keys & np.uint64((1 << width) - 1)
                arrays = [pa.array(x.astype(np.int64)) for x in (ids, left, right, counts)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema(fields))

    pairs = counted.where("chunk IS NULL").select("range", "keys", "counts").mapInArrow(read, ddl(fields))
    one = shorter.select(F.col("id").alias("left"), "lang", F.col("words").alias("start"), "firsts")
    two = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("end"), "lasts")
    return (
        pairs.join(one, "left")
        .join(two, "right")
        .select(
            "id",
            "lang",
            F.array_append("start", F.col("end")).alias("words"),
            "a",
            F.array_append("firsts", F.col("a")).alias("firsts"),
            F.array_append("lasts", F.col("a")).alias("lasts"),
            "left",
            "right",
        )
    )


def next_chunks(chunks: DataFrame, counted: DataFrame, width: int) -> DataFrame:
    """chunks with the numbers of the longer phrases in place of the shorter ones."""
    fields = {"chunk": "bigint", "ids": "binary"}
    answers = (
        counted.where("chunk IS NOT NULL")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("answers"))
        .select("chunk", F.col("answers.ids").alias("numbers"))
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, numbers in zip(batch["ids"], batch["numbers"]):
                ids = unpacked(data.as_py())
                places, keys = pair_keys(ids, width)
                longer = np.zeros(len(ids), np.uint32)
                answer = np.concatenate([unpacked(part) for part in numbers.as_py()])
                longer[places] = answer[np.unique(keys, return_inverse=True)[1]]
                found.append(packed(longer))
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"], pa.array(found, pa.binary())], schema=arrow_schema(fields)
            )

    return chunks.join(answers, "chunk").select("chunk", "ids", "numbers").mapInArrow(apply, ddl(fields))


def uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that occur somewhere outside every longer phrase.

    A phrase never occurs less often than one that contains it, so it is enough
    to look at those of one word more.
    """
    ends = longer.select("a", F.explode(F.array("left", "right")).alias("id")).distinct()
    return phrases.join(ends, ["id", "a"], "left_anti")


def weakest_cut() -> Column:
    """score, k, l and r of the cut after k words with the lowest score, the first of equal ones.

    Computed in decimals, since the products may pass 64 bits.
    """

    def cut(k: Column) -> Column:
        l, r = F.element_at("firsts", k), F.element_at("lasts", F.size("words") - k)
        wide = [x.cast("decimal(19,0)") for x in (F.col("a"), F.col("n"), l, r)]
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, listed: int = PHRASES_LISTED
) -> DataFrame:
    """The phrases of each language whose words most belong together.

    Of all phrases of two words up to the longest that occur at least so often,
    leaves out those that only occur inside longer ones. a, l and r are the
    counts of the phrase and of its parts at the weakest cut, n all words of the
    language, score 1000 * a * n / (l * r). Returns lang, rank, phrase, a, l, r,
    n and score of the first so many as listed; ties go to the higher count, then
    by phrase. Null texts have no words; null languages count as und; repeated
    rows count each. A table without words gives no rows.
    """
    chunks = word_chunks(docs).checkpoint()
    entries = chunks.select(
        "chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")
    ).select("chunk", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counted = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    totals = chunks.select("lang", counted.alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))

    words = frequent_words(entries, least).checkpoint()
    phrases = words.select("id", "lang", F.array("word").alias("words"), "a").distinct()
    phrases = phrases.withColumns({"firsts": F.array("a"), "lasts": F.array("a")}).checkpoint()
    #: Words are no candidates; they stand for an empty table where nothing longer is frequent.
    candidates = phrases.where(F.size("words") > 1)
    sequences = None
    for size in range(2, longest + 1):
        last, occurrences = phrases.agg(F.max("id"), F.sum("a")).first()
        if not last:
            break
        if sequences is None:
            sequences = numbered_chunks(chunks, words).checkpoint()
        ranges = LEAST_RANGES
        while ranges * RANGE_KEYS < occurrences:
            ranges *= 2
        width = max(last.bit_length(), ranges.bit_length())
        found = merged_counts(sequences, width, ranges, least).checkpoint()
        longer = longer_phrases(found, phrases, width, ranges).checkpoint()
        if size > 2:
            candidates = candidates.unionByName(uncovered(phrases, longer).drop("left", "right"))
        if size < longest:
            sequences = next_chunks(sequences, found, width).checkpoint()
        phrases = longer
    longest_ones = phrases.where(F.size("words") > 1).drop("left", "right")
    candidates = candidates.unionByName(longest_ones)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        candidates.join(totals, "lang")
        .withColumn("cut", weakest_cut())
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= listed)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
