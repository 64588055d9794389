"""Runnable corpus jobs: each applies one operator to a whole table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojastar.llm import (
    bpe,
    collocations,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    licenses,
    line_dedup,
    rank_bpe,
    secrets,
    simhash,
    substring_dedup,
    vocabulary_audit,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    documents, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.leaks(documents, benchmark)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return fingerprints.fingerprint_report(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    return line_dedup.line_report(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return substring_dedup.passage_report(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and decoded again."""
    return bpe.token_digests(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_report(table(spark, folder, "documents"))


def license_places(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and texts in every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(table(spark, folder, "documents"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from the others of its language."""
    return vocabulary_audit.audit_sources(table(spark, folder, "documents"))


def rank_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids of a rank file and decoded again."""
    return rank_bpe.rank_token_digests(table(spark, folder, "documents"))
