"""Apply rate-service answers to the rate table as they land.

A rate table is a folder of two tables that only grow: ``initial`` holds the
rates it started from, ``answers`` every rate that an answer gave.  Reading takes
the winner of each date -- the latest ``fetched_at``, ties to the larger
``response_id`` -- so an older answer that lands late changes nothing.  Spark's
file sink records each finished micro-batch in the log of ``answers``: a stop at
any point loses no rate and a retried batch is not applied twice.

The checkpoint holds what has been read; it belongs to its table, and a new
table needs a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.schemas import FX_RESPONSES
from lojastar.sources import fx
from lojastar.sources.raw import read_table

INITIAL_SCHEMA = "rate_date string, base string, quote string, rate string, loaded_at timestamp"
ANSWERS_SCHEMA = "rate_date string, rate string, fetched_at timestamp, response_id bigint, loaded_at timestamp"


def parsed_answers(responses: DataFrame) -> DataFrame:
    """The rates of all counting answers, stamped with the time they are applied."""
    return fx.parse_answers(responses).withColumn("loaded_at", F.current_timestamp())


def seed_table(spark: SparkSession, table_path: str, rates: DataFrame) -> None:
    """Add the starting rates of dates that have none yet.

    Safe on every start: a seed cut short by a failure is completed by the next.
    """
    path = f"{table_path}/initial"
    present = read_table(spark, path, INITIAL_SCHEMA).select("rate_date")
    missing = rates.select(*fx.RATE_COLUMNS).join(present, "rate_date", "left_anti")
    missing.select(*fx.RATE_COLUMNS).write.mode("append").parquet(path)


def apply_answers(table_path: str, responses: DataFrame) -> None:
    """Apply a batch of answers outside a stream; applying it again changes no rate."""
    parsed_answers(responses).write.mode("append").parquet(f"{table_path}/answers")


def start_fx_feed(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    initial_rates: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the feed of answers from ``landing`` (a folder or glob of answer files)."""
    if initial_rates is not None:
        seed_table(spark, table_path, initial_rates)
    reader = spark.readStream.schema(FX_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        parsed_answers(reader.parquet(landing))
        .writeStream.format("parquet")
        .option("path", f"{table_path}/answers")
        .option("checkpointLocation", f"{checkpoint}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rates(spark: SparkSession, table_path: str) -> DataFrame:
    """The rate table: rate_date, base, quote, rate, loaded_at; one row per date."""
    initial = read_table(spark, f"{table_path}/initial", INITIAL_SCHEMA)
    answers = read_table(spark, f"{table_path}/answers", ANSWERS_SCHEMA)
    winners = answers.groupBy("rate_date").agg(
        F.max_by(
            F.struct("rate", "loaded_at"), F.struct("fetched_at", "response_id", "loaded_at")
        ).alias("w")
    ).select("rate_date", "w.rate", "w.loaded_at")
    return fx.upsert_rates(initial, winners, F.col("loaded_at"))


def run_fx_feed(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    initial_rates: DataFrame | None = None,
) -> DataFrame:
    """Process every landed answer, then return the rate table."""
    start_fx_feed(spark, landing, table_path, checkpoint, initial_rates).awaitTermination()
    return read_rates(spark, table_path)
