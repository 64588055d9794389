"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit a binary classifier over hashed
letter n-grams tells the languages with a 1 from those with a 0. A document
goes to the codeword with the smallest weighted loss over all bits; a document
between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl

UNDETERMINED = "und"
#: Hash buckets of n-grams; n-grams of one to three characters are used.
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Characters handled at once, which bounds the memory of long texts.
PIECE = 1 << 18
#: n-grams after which more text adds no further evidence.
EVIDENCE = 200.0


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each character of the basic plane as itself if it is a letter, else as a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, piece by piece. Non-letters count as one space."""
    lowered = text.lower()
    for start in range(0, len(lowered), PIECE):
        piece = lowered[start : start + PIECE + max(ORDERS) - 1]
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 1 << 16, letters()[codes & 0xFFFF], codes)
        spaces = codes == 32
        codes = codes[~(spaces & np.r_[False, spaces[:-1]])].astype(np.uint64)
        for order in ORDERS:
            if len(codes) < order:
                continue
            mixed = codes[: len(codes) - order + 1] + np.uint64(order << 40)
            for k in range(1, order):
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - order + 1 + k]
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            yield (mixed >> np.uint64(48)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """n distinct rows of +1 and -1, far from each other.

    Up to six languages get the exhaustive code, all ways to split them in
    two; more get 15 times log2(n) balanced columns from a fixed seed.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 6:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    random = np.random.default_rng(7)
    half = np.where(np.arange(n) < n // 2, 1.0, -1.0)
    return np.stack([random.permutation(half) for _ in range(15 * int(np.ceil(np.log2(n))))], 1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: evidence of each n-gram for a 1
    trust: np.ndarray  # weight of each bit in the loss

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of the belief, and whether a second one is as near.

        A text that is null or has no letter is "und" with score 0.
        """
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        total, n = np.zeros(self.weights.shape[1]), 0
        for buckets in grams(text):
            total += self.weights[buckets].sum(0)
            n += len(buckets)
        votes = total / n * min(n, EVIDENCE)
        losses = np.logaddexp(0, -self.codes * votes) @ self.trust
        belief = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        score = float(belief[best] / belief.sum())
        return self.languages[best], score, score <= 0.5 + 1e-9 and len(self.languages) > 1


def learn(labelled: DataFrame, per_language: int = 4000) -> LanguageModel:
    """Fit a model on text and lang of labelled rows.

    About per_language distinct texts of each language are used, those with the
    smallest hashes, and all of a language with fewer. Copies of a text count
    once; rows with a null text or lang teach nothing.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    distinct = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones((0, 1)), np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    span = 1 << 20
    share = F.create_map(
        *[
            F.lit(x)
            for lang, n in sizes.items()
            for x in (lang, span if n <= per_language else int(per_language / n * span) + 1)
        ]
    )
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(span)) < share[F.col("lang")]).distinct()
    fields = {"lang": "string", "bucket": "int", "n": "bigint"}
    schema = arrow_schema(fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                own = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in grams(text):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in seen.items():
            used = own.nonzero()[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(own[used])],
                schema=schema,
            )

    counts = sample.mapInArrow(count, ddl(fields)).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most languages x buckets rows
    languages = sorted(sizes)
    seen = np.zeros((len(languages), BUCKETS))
    number = {lang: i for i, lang in enumerate(languages)}
    rows = [number[lang] for lang in table["lang"].to_pylist()]
    seen[rows, table["bucket"].to_numpy()] = table["n"].to_numpy()
    frequency = (seen + 0.5) / (seen + 0.5).sum(1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    positive = frequency.T @ (ones / np.maximum(1, ones.sum(0)))
    negative = frequency.T @ (zeros / np.maximum(1, zeros.sum(0)))
    weights = np.log(np.maximum(positive, 1e-12)) - np.log(np.maximum(negative, 1e-12))
    # A bit is trusted as far as its classifier separates the languages it was fitted on.
    margins = codes * (frequency @ weights)
    trust = np.clip(margins.min(0), 0, None) if len(languages) > 1 else np.ones(1)
    trust = trust / trust.max() + 0.05 if trust.max() > 0 else np.ones(len(trust))
    return LanguageModel(languages, codes, weights.astype(np.float32), trust)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language, score and ambiguity of every document, from its text alone.

    All columns of docs stay; columns named lang_pred, score or ambiguous are
    replaced. Each input row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x bits, whatever the corpus

    def rule(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], pa.bool_()),
            ],
            names=["lang_pred", "score", "ambiguous"],
        )

    rule = F.arrow_udf(rule, "lang_pred string, score double, ambiguous boolean")
    found = docs.withColumn("_found", rule(F.col("text").cast("string")))
    return found.withColumns(
        {name: F.col("_found")[name] for name in ("lang_pred", "score", "ambiguous")}
    ).drop("_found")


def fold() -> Column:
    """A fifth of all documents has 0 here and is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: the predicted language by a model that has not seen the held-out fifth.

    Documents without doc_id count as held out.
    """
    model = learn(docs.where(fold() != 0))
    columns = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(fold() == 0, F.lit(True)).alias("held_out"), "text"
    )
    return identify(columns, model).select("doc_id", "held_out", "lang_pred", "score")
