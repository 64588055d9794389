"""Loads into the raw tables: full refreshes and day-partitioned order loads.

Raw orders and order lines are Parquet tables partitioned by
``_loaded_for_date`` (the purchase day, ``YYYY-MM-DD`` text).  A day is
replaced by writing its partition folder in overwrite mode, so re-running a
day never duplicates rows and an empty day clears its partition (a dynamic
partition overwrite would leave an empty day's old rows in place).

A full refresh publishes its seven tables as one release, so readers see all new
tables or all old ones.  A
failed day load is repaired by running it again, which is safe because every
load replaces what it writes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.operators.key_filter import key_bits, may_be_among
from lojastar.operators.releases import Releases
from lojastar.operators.staging import current_orders
from lojastar.schemas import LOAD_DAY, RAW_ORDER_LINES, RAW_ORDERS, SHOP_ORDERS
from lojastar.session import COMPRESSION, write_all
from lojastar.sources.raw import read_source, read_table

# Raw table name -> the source table that feeds it, for the full refresh.
REFERENCE_TABLES = (
    ("customers", "shop_customers"),
    ("products", "shop_products"),
    ("sellers", "shop_sellers"),
    ("geolocation", "geo_points"),
    ("order_payments", "order_payments"),
    ("order_reviews", "order_reviews"),
    ("category_translation", "category_names"),
)

# The folder of full refreshes. The last but one is kept, so that runs can tell what changed.
REFERENCE = "reference"
KEPT_REFRESHES = 2

RAW_ORDERS_TABLE = "orders"
RAW_LINES_TABLE = "order_items"

ORDER_COLUMNS = tuple(f.name for f in RAW_ORDERS.fields if f.name != LOAD_DAY)
LINE_COLUMNS = tuple(f.name for f in RAW_ORDER_LINES.fields if f.name != LOAD_DAY)


def purchase_day() -> F.Column:
    """The purchase day of an order: the first ten characters of its purchase time."""
    return F.substring(F.col("order_purchase_timestamp"), 1, 10)


# ---------------------------------------------------------------- reference
def full_refresh(spark: SparkSession, source_folder: str, raw_dir: str) -> DataFrame:
    """Replace the seven reference raw tables with their sources, values as text.

    All seven are replaced or none: a run that fails leaves the tables of the
    last finished run in force.  Every source's columns are checked before
    anything is written.  Returns ``(table_name, row_count)`` of the written
    tables; read them with ``reference_table``.
    """
    sources = {raw: read_source(spark, source_folder, src) for raw, src in REFERENCE_TABLES}
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    refreshes = Releases(spark, f"{raw_dir}/{REFERENCE}", KEPT_REFRESHES)
    refreshes.publish(run, sources)
    counts = refreshes.row_counts().where(F.col("release") == run)
    return counts.select("table_name", "row_count")


def reference_table(spark: SparkSession, raw_dir: str, name: str, schema, refresh: str | None = None) -> DataFrame:
    """One reference raw table as the last finished full refresh left it, or another kept one."""
    refreshes = Releases(spark, f"{raw_dir}/{REFERENCE}", KEPT_REFRESHES)
    return refreshes.read(name, refresh).select(*schema.fieldNames())


# ---------------------------------------------------------------- day loads
def _orders_in(shop_orders: DataFrame, day_filter: F.Column) -> DataFrame:
    """Current orders whose purchase day satisfies ``day_filter``.

    Only orders with some extract passing the filter can qualify, so the
    latest-extract aggregate runs on those orders and a few others; the final
    filter applies to the current extract.
    """
    known = shop_orders.where("order_id IS NOT NULL")
    touched = may_be_among(known, key_bits(known.where(day_filter), "order_id"), "order_id")
    return current_orders(touched, stamped=True).where(day_filter)


def day_orders(shop_orders: DataFrame, day: str) -> DataFrame:
    """Current orders purchased on ``day``, stamped with it and their extract time."""
    # A prefix of the raw text, which the Parquet scan can skip row groups by.
    return _orders_in(shop_orders, F.col("order_purchase_timestamp").startswith(day)).select(
        *ORDER_COLUMNS, "extracted_at", F.lit(day).alias(LOAD_DAY)
    )


def day_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line (repeats kept) of ``orders``, stamped with its order's day."""
    days = orders.select("order_id", LOAD_DAY)
    return may_be_among(order_lines, key_bits(orders, "order_id"), "order_id").join(days, "order_id", "inner").select(
        *LINE_COLUMNS, LOAD_DAY
    )


def _write_day(df: DataFrame, table_dir: str, day: str) -> None:
    df.drop(LOAD_DAY).write.mode("overwrite").parquet(f"{table_dir}/{LOAD_DAY}={day}", compression=COMPRESSION)


def load_day(
    shop_orders: DataFrame, order_lines: DataFrame, day: str, raw_dir: str
) -> None:
    """Replace partition ``day`` of raw orders and raw order lines.

    Other days are untouched; a day without orders ends with both partitions
    empty; re-running adds no duplicates.
    """
    dt.date.fromisoformat(day)
    # One day's orders: kept for the two writes instead of computed twice.
    orders = day_orders(shop_orders, day).persist()
    try:
        lines = day_lines(order_lines, orders)
        write_all(
            [
                lambda: _write_day(orders, f"{raw_dir}/{RAW_ORDERS_TABLE}", day),
                lambda: _write_day(lines, f"{raw_dir}/{RAW_LINES_TABLE}", day),
            ]
        )
    finally:
        orders.unpersist()


def days_of(start: str, end: str) -> list[str]:
    """Every ``YYYY-MM-DD`` day from ``start`` to ``end`` inclusive."""
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def load_range(
    shop_orders: DataFrame, order_lines: DataFrame, start: str, end: str, raw_dir: str
) -> None:
    """Load every day of [start, end] with the result of one ``load_day`` per day.

    Days with orders are written in one partitioned write (dynamic partition
    overwrite replaces exactly those days); in each table, days of the range
    without rows get their partitions cleared by an empty overwrite.
    """
    days = days_of(start, end)
    # The lower bound on the raw text reaches the Parquet scan, the exact test follows.
    in_range = (F.col("order_purchase_timestamp") >= start) & purchase_day().between(F.lit(start), F.lit(end))
    # The range's orders feed both writes and the list of loaded days.
    orders = _orders_in(shop_orders, in_range).select(
        *ORDER_COLUMNS, "extracted_at", purchase_day().alias(LOAD_DAY)
    ).persist()
    try:
        _write_range(orders, order_lines, raw_dir)
        sold = orders.join(order_lines.select("order_id"), "order_id", "left_semi")
        # One row per loaded day at most: small, bounded collects.
        with_orders, with_lines = (
            {r[0] for r in df.select(LOAD_DAY).distinct().collect()} for df in (orders, sold)
        )
    finally:
        orders.unpersist()
    for schema, table, loaded in (
        (orders.schema, RAW_ORDERS_TABLE, with_orders),
        (RAW_ORDER_LINES, RAW_LINES_TABLE, with_lines),
    ):
        empty = shop_orders.sparkSession.createDataFrame([], schema)
        clear_days(empty, f"{raw_dir}/{table}", [day for day in days if day not in loaded])


def replace_days(rows: DataFrame, table_dir: str, column: str = LOAD_DAY) -> None:
    """Write rows to a table partitioned by day, replacing exactly the days they hold.

    The rebalance hint groups rows by day so each day gets few files, while
    adaptive execution splits a day too large for one task and merges small
    days together.
    """
    (
        rows.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table_dir, compression=COMPRESSION)
    )


def clear_days(empty: DataFrame, table_dir: str, days: Iterable[str], column: str = LOAD_DAY) -> None:
    """Leave the partitions of ``days`` without rows; ``empty`` gives the columns."""
    for day in days:
        empty.drop(column).write.mode("overwrite").parquet(f"{table_dir}/{column}={day}")


def _write_range(orders: DataFrame, order_lines: DataFrame, raw_dir: str) -> None:
    """Write the range's orders and their lines, replacing exactly their days."""
    lines = day_lines(order_lines, orders)
    write_all(
        [
            lambda: replace_days(orders, f"{raw_dir}/{RAW_ORDERS_TABLE}"),
            lambda: replace_days(lines, f"{raw_dir}/{RAW_LINES_TABLE}"),
        ]
    )


def read_raw_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day-partitioned raw orders table (empty when nothing is loaded)."""
    return read_table(spark, f"{raw_dir}/{RAW_ORDERS_TABLE}", RAW_ORDERS)


def read_raw_extracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw orders as extracts: an order loaded under two days has two rows,
    told apart by ``extracted_at``."""
    return read_table(spark, f"{raw_dir}/{RAW_ORDERS_TABLE}", SHOP_ORDERS).select(*SHOP_ORDERS.fieldNames())


def read_raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day-partitioned raw order-lines table."""
    return read_table(spark, f"{raw_dir}/{RAW_LINES_TABLE}", RAW_ORDER_LINES)


def replay_days(
    spark: SparkSession, source_folder: str, days: Iterable[str], raw_dir: str
) -> DataFrame:
    """Run ``load_day`` for each day in order and return the raw orders table."""
    shop_orders = read_source(spark, source_folder, "shop_orders")
    order_lines = read_source(spark, source_folder, "order_lines")
    for day in days:
        load_day(shop_orders, order_lines, day, raw_dir)
    return read_raw_orders(spark, raw_dir)
