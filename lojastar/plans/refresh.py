"""Scheduled days and backfills of the warehouse, end to end.

``refresh_day`` loads the day's orders and lines into the raw day
partitions, refreshes the seven reference raw tables, applies the day's rate
answers to the raw rate table, builds staging and marts from the raw layer,
advances the order-status history and grades every check, publishing only
the marts that pass.  Everything persists under one warehouse folder, so the
next day's run continues from it:

    <warehouse>/raw/...           raw tables (orders and lines by day)
    <warehouse>/items/...         the order-item fact by order date, built day by day
    <warehouse>/orders/...        the order fact by order date, kept current (see plans.order_fact)
    <warehouse>/history/as_of=... the order-status versions each run opened
    <warehouse>/marts/...         releases of the marts and the graded report

``backfill`` does the same for a range of days, without history and checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojastar.operators import scd2
from lojastar.operators.incremental import changed_keys
from lojastar.operators.releases import Releases
from lojastar.operators.staging import current_orders
from lojastar.plans.gate import SHUFFLED_STAGES, quality_gate, release_name, written_tables
from lojastar.plans.marts import Warehouse
from lojastar.plans.order_fact import OrderFact
from lojastar.schemas import LOAD_DAY, SOURCES
from lojastar.sources import loads
from lojastar.sources.raw import Sources, read_table
from lojastar.streaming import fx_feed

RAW_RATES = "fx_rates"
HISTORY = "history"
ITEMS = "items"
ORDERS = "orders"

ITEMS_SCHEMA = (
    "order_item_id string, order_id string, order_item_number int, product_id string, seller_id string, "
    "product_category string, price decimal(12,2), freight_value decimal(12,2), "
    "gross_item_value decimal(13,2), order_date date"
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("purchased_at", T.TimestampNTZType()),
        T.StructField(scd2.VALID_FROM, T.TimestampNTZType()),
        T.StructField("as_of", T.StringType()),
    ]
)


class RawLayer:
    """The raw tables of a warehouse folder, offered under the source names
    so that the same staging and marts build from them.

    An order loaded on several days (its purchase day changed between
    loads) counts with its latest extract, and only the lines of that day count.
    With ``line_days``, order lines are read from the partitions of those days alone.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, line_days: Collection[str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.line_days = line_days

    def _ref(self, raw_name: str, source: str) -> DataFrame:
        return loads.reference_table(self.spark, self.raw_dir, raw_name, SOURCES[source])

    @property
    def shop_orders(self) -> DataFrame:
        return loads.read_raw_extracts(self.spark, self.raw_dir)

    @property
    def order_lines(self) -> DataFrame:
        current = current_orders(self.shop_orders)
        days = current.select("order_id", loads.purchase_day().alias(LOAD_DAY))
        lines = loads.read_raw_lines(self.spark, self.raw_dir)
        if self.line_days is not None:
            lines = lines.where(F.col(LOAD_DAY).isin(*self.line_days))
        return lines.join(days, ["order_id", LOAD_DAY], "left_semi").select(*loads.LINE_COLUMNS)

    @property
    def usd_brl_rates(self) -> DataFrame:
        return fx_feed.read_rates(self.spark, f"{self.raw_dir}/{RAW_RATES}")

    def __getattr__(self, name: str) -> DataFrame:
        for raw_name, source in loads.REFERENCE_TABLES:
            if source == name:
                return self._ref(raw_name, source)
        raise AttributeError(name)


def advance_history(spark: SparkSession, history_dir: str, stg_orders: DataFrame, as_of: dt.datetime) -> None:
    """Add the order-status versions that a run at ``as_of`` opens to the history.

    A repeated run starts from the same versions as the first one and replaces
    its result.
    """
    source = stg_orders.select("order_id", "order_status", "purchased_at")
    stamp = f"{as_of:%Y-%m-%dT%H%M%S}"
    earlier = read_table(spark, history_dir, HISTORY_SCHEMA).where(F.col("as_of") < stamp)
    opened = scd2.new_versions(earlier, source, "order_id", ["order_status"], as_of)
    opened.write.mode("overwrite").parquet(f"{history_dir}/as_of={stamp}")


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The order-status history: one row per version with its start and end."""
    versions = read_table(spark, history_dir, HISTORY_SCHEMA).drop("as_of")
    return scd2.with_ends(versions, "order_id")


def read_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """The order-item fact as the loads so far have built it."""
    return read_table(spark, f"{warehouse}/{ITEMS}", ITEMS_SCHEMA)


def refresh_items(spark: SparkSession, warehouse: str, days: Collection[str]) -> None:
    """Bring the order-item fact up to date with the raw partitions of ``days``.

    Only the fact's partitions of those days are rebuilt, with those that an
    order left when its purchase day changed, so a line never stands under two
    days. The result depends on the raw tables alone: days may be loaded late,
    in any order, or again after a failure. The first build takes every day.
    """
    table = f"{warehouse}/{ITEMS}"
    raw = f"{warehouse}/raw"
    orders = loads.read_raw_orders(spark, raw).select("order_id", LOAD_DAY)
    if not read_items(spark, warehouse).isEmpty():
        loaded = orders.where(F.col(LOAD_DAY).isin(*days)).select("order_id")
        # An order that has left these days may still stand under another one.
        standing = read_items(spark, warehouse).where(F.col("order_date").isin(*days)).select("order_id")
        orders = orders.join(loaded.union(standing).distinct(), "order_id", "left_semi")
    # One row per day: bounded by the calendar.
    touched = {r[0] for r in orders.select(LOAD_DAY).distinct().collect()} | set(days)
    items = Warehouse(spark, RawLayer(spark, raw, touched)).fct_order_items.persist()
    try:
        loads.replace_days(items, table, "order_date")
        filled = {str(r[0]) for r in items.select("order_date").distinct().collect()}
        loads.clear_days(items.limit(0), table, sorted(touched - filled), "order_date")
    finally:
        items.unpersist()


def refresh_orders(spark: SparkSession, warehouse: str, days: Collection[str]) -> None:
    """Bring the order fact up to date with the raw tables after ``days`` were loaded.

    Looks at the orders of these days, and at those whose payments, reviews or
    customer differ from the reference tables that the fact was last built from.
    """
    raw = f"{warehouse}/raw"
    sources, fact = RawLayer(spark, raw), OrderFact(spark, f"{warehouse}/{ORDERS}")
    refreshes = Releases(spark, f"{raw}/{loads.REFERENCE}", loads.KEPT_REFRESHES).state()
    last = fact.table.state().notes.get("reference")
    touched = None
    if last in refreshes.releases:
        touched = loads.read_raw_orders(spark, raw).where(F.col(LOAD_DAY).isin(*days)).select("order_id")
        if last != refreshes.current:

            def changed(name: str, source: str, key: str) -> DataFrame:
                before, now = (loads.reference_table(spark, raw, name, SOURCES[source], r) for r in (last, None))
                return changed_keys(before, now, key)

            buyers = changed("customers", "shop_customers", "customer_id")
            touched = (
                touched.union(changed("order_payments", "order_payments", "order_id"))
                .union(changed("order_reviews", "order_reviews", "order_id"))
                .union(sources.shop_orders.join(buyers, "customer_id", "left_semi").select("order_id"))
            )
    fact.refresh(sources, release_name(), touched, days, {"reference": refreshes.current})


def refresh_day(spark: SparkSession, source_folder: str, warehouse: str, day: str) -> DataFrame:
    """Run the warehouse for one day; returns the graded check report."""
    src = Sources(spark, source_folder)
    raw = f"{warehouse}/raw"
    loads.full_refresh(spark, source_folder, raw).collect()
    loads.load_day(src.shop_orders, src.order_lines, day, raw)
    rates_dir = f"{raw}/{RAW_RATES}"
    fx_feed.seed_table(spark, rates_dir, src.usd_brl_rates)
    todays = src.fx_responses.where(
        (F.col("endpoint") == "daily") & (F.col("requested") == F.lit(day))
    )
    fx_feed.apply_answers(rates_dir, todays)
    wh = _with_facts(spark, warehouse, [day])
    as_of = dt.datetime.fromisoformat(day) + dt.timedelta(days=1)
    advance_history(spark, f"{warehouse}/{HISTORY}", wh.stg_orders, as_of)
    report, _ = quality_gate(wh, f"{warehouse}/marts")
    return report


def _with_facts(spark: SparkSession, warehouse: str, days: Collection[str]) -> Warehouse:
    """The warehouse over its raw tables, with both order facts updated for ``days`` instead of rebuilt."""
    refresh_items(spark, warehouse, days)
    refresh_orders(spark, warehouse, days)
    wh = Warehouse(spark, RawLayer(spark, f"{warehouse}/raw"))
    wh.fct_order_items = read_items(spark, warehouse)
    wh.fct_orders = OrderFact(spark, f"{warehouse}/{ORDERS}").read()
    return wh


def backfill(spark: SparkSession, source_folder: str, warehouse: str, start: str, end: str) -> DataFrame:
    """Load every day from start to end, rebuild what depends on them, and report each day.

    The report is read from the written tables: the day's raw orders and lines,
    and its orders, lines and values in the two facts. A failed or repeated
    backfill is run again as it is.
    """
    src = Sources(spark, source_folder)
    raw, marts = f"{warehouse}/raw", f"{warehouse}/marts"
    loads.full_refresh(spark, source_folder, raw)
    loads.load_range(src.shop_orders, src.order_lines, start, end, raw)
    fx_feed.seed_table(spark, f"{raw}/{RAW_RATES}", src.usd_brl_rates)
    wh, releases = _with_facts(spark, warehouse, loads.days_of(start, end)), Releases(spark, marts)
    published = written_tables(wh, releases)
    releases.finish(release_name(), [*Warehouse.MARTS, *SHUFFLED_STAGES])

    def per_day(table: DataFrame, day: str, **measures: F.Column) -> DataFrame:
        own = table.withColumn("load_date", F.col(day).cast("date")).where(
            F.col("load_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        )
        return own.groupBy("load_date").agg(*[m.alias(name) for name, m in measures.items()])

    rows = F.count(F.lit(1))
    report = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("load_date")
    )
    for counted in (
        per_day(loads.read_raw_orders(spark, raw), LOAD_DAY, raw_orders=rows),
        per_day(loads.read_raw_lines(spark, raw), LOAD_DAY, raw_lines=rows),
        per_day(
            published["fct_orders"],
            "order_date",
            fact_orders=rows,
            total_payment_value=F.sum("total_payment_value").cast("decimal(22,2)"),
        ),
        per_day(
            published["fct_order_items"],
            "order_date",
            fact_lines=rows,
            gross_item_value=F.sum("gross_item_value").cast("decimal(22,2)"),
        ),
    ):
        report = report.join(counted, "load_date", "left")
    return report.select(
        "load_date",
        *[
            F.coalesce(name, F.lit(0).cast(kind)).alias(name)
            for name, kind in (
                ("raw_orders", "bigint"),
                ("raw_lines", "bigint"),
                ("fact_orders", "bigint"),
                ("fact_lines", "bigint"),
                ("gross_item_value", "decimal(22,2)"),
                ("total_payment_value", "decimal(22,2)"),
            )
        ],
    )
