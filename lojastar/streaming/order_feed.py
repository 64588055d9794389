"""Apply order extracts to the day-partitioned raw orders table as they land.

The table only grows: every micro-batch adds its extracts to the partitions of
their purchase days, and reading takes the latest extract of each order.  So a
late extract changes nothing, an order whose purchase day changed moves, and no
written row is ever at risk.  Spark's file sink records each finished batch in
the table's own log; readers see whole batches only, and a batch retried after a
stop is not applied twice.

The checkpoint holds what has been read; it belongs to its table, and a new
table needs a new checkpoint.

``compact`` keeps a second table with one row for each order in the partition of its
purchase day, for readers of single days. It can run at any time beside the stream:
it takes up the files that came since it last ran and rewrites only the days on which
an order changed. A stopped compaction changes nothing and is simply run again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.operators.day_table import DayTable
from lojastar.operators.staging import current_orders
from lojastar.schemas import LOAD_DAY, SHOP_ORDERS
from lojastar.sources.loads import ORDER_COLUMNS, purchase_day
from lojastar.sources.raw import read_table

TABLE_SCHEMA = T.StructType([*SHOP_ORDERS.fields, T.StructField(LOAD_DAY, T.StringType())])


def start_order_feed(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the feed from ``landing`` (a folder or glob of extract files).

    Returns the ``StreamingQuery``; with ``available_now`` it processes what
    has landed and stops.
    """
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    extracts = reader.parquet(landing).withColumn(LOAD_DAY, purchase_day())
    # Grouped by day, so that a batch writes few files for each day.
    writer = (
        extracts.hint("rebalance", LOAD_DAY)
        .writeStream.format("parquet")
        .partitionBy(LOAD_DAY)
        .option("path", table_path)
        .option("checkpointLocation", f"{checkpoint}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw orders table: the current row of each order plus its day stamp."""
    current = current_orders(read_table(spark, table_path, TABLE_SCHEMA))
    return current.select(*ORDER_COLUMNS, purchase_day().alias(LOAD_DAY))


def compact(spark: SparkSession, table_path: str, days_path: str) -> list[str]:
    """Bring the table of days up to date with the streamed extracts; return the rewritten days.

    Batches follow each other, so whatever a later one adds is no older than the newest
    file taken up before. Files of that very moment are read again, which does no harm:
    an extract that is no later than the row in place changes nothing.
    """
    table = DayTable(spark, days_path, LOAD_DAY)
    taken = int(table.state().notes.get("files_until", 0))
    written = F.col("_metadata.file_modification_time")
    files = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    new = files.where(written >= F.timestamp_micros(F.lit(taken)))
    until = new.agg(F.max(F.unix_micros(written))).first()[0]
    if until is None:
        return []
    latest = _by_day(current_orders(new, stamped=True))
    notes = {"files_until": str(until)}
    return table.upsert(TABLE_SCHEMA, latest, "order_id", str(until), later="extracted_at", notes=notes)


def read_days(spark: SparkSession, days_path: str, days: Collection[str] | None = None) -> DataFrame:
    """The orders of the given purchase days, or of all, as the last compaction left them."""
    rows = DayTable(spark, days_path, LOAD_DAY).read(TABLE_SCHEMA, days)
    return rows.select(*ORDER_COLUMNS, purchase_day().alias(LOAD_DAY))


def _by_day(orders: DataFrame) -> DataFrame:
    """Orders with their purchase day, NULL where the text is no day."""
    return orders.withColumn(LOAD_DAY, F.when(purchase_day().rlike(r"^\d{4}-\d\d-\d\d$"), purchase_day()))


def run_order_feed(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, days_path: str
) -> DataFrame:
    """Process everything landed so far, then return the raw orders by purchase day."""
    start_order_feed(spark, landing, table_path, checkpoint).awaitTermination()
    compact(spark, table_path, days_path)
    return read_days(spark, days_path)


def source_glob(folder: str, name: str) -> str:
    """A glob for a source table stored as ``<folder>/<name>.parquet``.

    A file stream source needs a folder or a glob, never a bare file path.
    """
    return f"{folder.rstrip('/')}/{name}.parquet*"
