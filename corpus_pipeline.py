"""From raw documents to token ids in five stages.

Each stage takes (spark, docs, folder) and returns the rows that go on; its
result is written as Parquet and read again as the next stage's docs. All but
the last return the columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.llm import bpe, decontamination, language_id, line_dedup, simhash

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or two languages as likely.

    The model learns from the documents' own labels; the labels stay as they are.
    Without any label to learn from, only documents without letters are dropped.
    """
    model = language_id.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language_id.identify(docs, model)
    rejected = (F.col("lang_pred") == language_id.UNDETERMINED) | F.col("ambiguous")
    return found.where(~rejected).select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; every document stays, n_chars follows its text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, bits=3).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, with their number."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    Every stage is written under a new folder in spark.checkpoint.dir. That
    folder must be shared by the cluster; the caller removes it when done.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    out = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}_{name}")
        docs = spark.read.parquet(f"{out}/{number}_{name}")
    return docs
