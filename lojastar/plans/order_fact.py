"""The order fact kept current over scheduled runs, without building it anew.

A run is told which orders have new rows in any feed. It adds the orders of days
whose exchange rate has changed since the last run, works out the fact's rows for
these orders alone, compares them with the rows that the fact holds, and rewrites
only the days on which a row is new, different or gone. Each run logs what it
changed.

    <fact>/facts/...        the order fact by order date (see operators.day_table)
    <fact>/changes/run=...  the changes of each run
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.functions.casts import text_caster
from lojastar.functions.temporal import ntz_literal, to_text_time
from lojastar.operators.day_table import NO_DAY, DayTable, day_of
from lojastar.operators.key_filter import are_not_among, key_bits, may_be_among
from lojastar.plans.marts import Warehouse
from lojastar.sources import fx
from lojastar.sources.raw import Sources, read_table

FACT_SCHEMA = (
    "order_id string, customer_key string, order_status string, purchased_at timestamp_ntz, order_date date, "
    "customer_state string, delivery_days double, delivery_vs_estimate_days double, delivered_on_time boolean, "
    "item_count bigint, items_price decimal(22,2), freight_value decimal(22,2), total_payment_value decimal(22,2), "
    "brl_per_usd decimal(12,6), total_payment_value_usd decimal(22,2), review_score int"
)
CHANGES_SCHEMA = (
    "order_date date, added_orders bigint, changed_orders bigint, total_payment_value decimal(22,2), run string"
)
ADDED, CHANGED, GONE = "added", "changed", "gone"
#: The feeds that hold rows of single orders.
ORDER_FEEDS = ("shop_orders", "order_lines", "order_payments", "order_reviews")


class OrdersOf:
    """Sources narrowed to the rows of some orders; other rows go before any shuffle."""

    def __init__(self, sources, order_ids: DataFrame, bits: DataFrame):
        self.sources = sources
        self.order_ids = order_ids
        self.bits = bits

    def __getattr__(self, name: str) -> DataFrame:
        table = getattr(self.sources, name)
        return self.narrowed(table) if name in ORDER_FEEDS else table

    def narrowed(self, table: DataFrame) -> DataFrame:
        return may_be_among(table, self.bits, "order_id").join(self.order_ids, "order_id", "left_semi")


class SeenBy:
    """What had arrived before a time: extracts, answered reviews and answers of the rate service.

    Other tables carry no time of arrival and are seen whole.
    """

    def __init__(self, sources, before: dt.datetime):
        self.sources = sources
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        table = getattr(self.sources, name)
        if name == "shop_orders":
            return table.where(F.col("extracted_at") < ntz_literal(self.before))
        if name == "order_reviews":
            return table.where(F.col("review_answer_timestamp") < f"{self.before:%Y-%m-%d %H:%M:%S}")
        if name == "usd_brl_rates":
            answers = self.sources.fx_responses
            answered = answers.where(F.col("fetched_at") < F.lit(f"{self.before:%Y-%m-%dT%H:%M:%S}Z").cast("timestamp"))
            return fx.load_answers(table, answered)
        return table


def arrived_orders(sources, since: dt.datetime, before: dt.datetime) -> DataFrame:
    """The ids of orders with an extract or an answered review from ``since`` on and before ``before``."""
    seen = SeenBy(sources, before)
    extracts = seen.shop_orders.where(F.col("extracted_at") >= ntz_literal(since))
    reviews = seen.order_reviews.where(F.col("review_answer_timestamp") >= f"{since:%Y-%m-%d %H:%M:%S}")
    return extracts.select("order_id").union(reviews.select("order_id"))


class OrderFact:
    """The order fact stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = DayTable(spark, f"{path}/facts", "order_date")

    def read(self, days: list[str] | None = None) -> DataFrame:
        return self.table.read(FACT_SCHEMA, days)

    def changes(self) -> DataFrame:
        """Per run and order date, the orders added and changed and the day's total after the run.

        Runs that did not finish are left out.
        """
        log = read_table(self.spark, f"{self.path}/changes", CHANGES_SCHEMA)
        return log.where(F.col("run") <= self.table.state().run)

    def refresh(
        self,
        sources,
        run: str,
        touched: DataFrame | None = None,
        days: Collection[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Bring the fact up to date with ``sources``.

        ``run`` names the run; names must ascend, and a run that has finished
        changes nothing when run again. ``touched`` has the order_id of every
        order with rows that are new, different or gone since the last run;
        without it, and on the first run, all orders are compared. Orders of
        ``days`` are compared too, in case they have left the sources. The
        table's log keeps ``notes`` for the next run.
        """
        state = self.table.state()
        if run <= state.run:
            return
        # One rate for each calendar day.
        rates = {str(day): str(rate) for day, rate in Warehouse(self.spark, sources).dim_fx_rates.collect()}
        held = ids = bits = None
        if state.places and touched is not None:
            moved = {day for day in state.places if day != NO_DAY and rates.get(day) != state.notes.get(day)}
            standing = self.table.read(FACT_SCHEMA, moved.union(days), state).select("order_id")
            ids = touched.select("order_id").union(standing).distinct().persist()
            bits = key_bits(ids, "order_id").persist()
            sources = OrdersOf(sources, ids, bits)
            held = self._days_of(sources.shop_orders).union(moved, days)
        old = self.table.read(FACT_SCHEMA, held, state)
        if ids is not None:
            old = sources.narrowed(old)
        changed = self._compared(Warehouse(self.spark, sources).fct_orders, old).persist()
        # From here on, one row for each day that changes.
        pairs = changed.select(day_of("order_date").alias("day"), "old_day", "change").distinct().collect()
        touched_days = {row.old_day for row in pairs if row.old_day} | {row.day for row in pairs if row.change != GONE}
        kept = self._without(self.table.read(FACT_SCHEMA, touched_days, state), changed, bits)
        rows = changed.where(F.col("change") != GONE).unionByName(kept, allowMissingColumns=True)
        totals = self._totals(rows).collect()
        log = [(*row[1:], run) for row in totals if row.added_orders or row.changed_orders]
        written = self.spark.createDataFrame(log, CHANGES_SCHEMA).drop("run").coalesce(1)
        written.write.mode("overwrite").parquet(f"{self.path}/changes/run={run}")
        filled = {row.day for row in totals}
        facts = rows.select(*old.columns)
        self.table.replace(facts, filled, touched_days - filled, run, rates | dict(notes or {}), state)
        for kept_for_run in (changed, ids, bits):
            if kept_for_run is not None:
                kept_for_run.unpersist()

    @staticmethod
    def _without(table: DataFrame, changed: DataFrame, bits: DataFrame | None) -> DataFrame:
        """The table's rows of other orders than the changed ones, which are among those with a bit set."""
        if bits is None:
            return table.join(changed, "order_id", "left_anti")
        looked_at = may_be_among(table, bits, "order_id").join(changed, "order_id", "left_anti")
        return are_not_among(table, bits, "order_id").unionByName(looked_at)

    @staticmethod
    def _days_of(extracts: DataFrame) -> set[str]:
        """Every day under which an order may stand, since one of its extracts was purchased then."""
        purchased = to_text_time("order_purchase_timestamp", text_caster(extracts)).cast("date")
        days = extracts.select(purchased.alias("day")).select(day_of("day").alias("day"))
        return {row.day for row in days.distinct().collect()}

    @staticmethod
    def _compared(new: DataFrame, old: DataFrame) -> DataFrame:
        """The rows in which two states of the fact differ.

        ``change`` says whether an order is added, changed or gone, when only its id
        is given; ``old_day`` is the day it stood under.
        """
        before = old.select("order_id", F.struct(*old.columns).alias("old"), day_of("order_date").alias("old_day"))
        after = new.select("order_id", F.struct(*old.columns).alias("new"))
        change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), GONE).otherwise(CHANGED)
        return (
            after.join(before, "order_id", "full")
            .where(~F.col("new").eqNullSafe(F.col("old")))
            .select("order_id", *[f"new.{c}" for c in old.columns if c != "order_id"], "old_day", change.alias("change"))
        )

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        """Per day, the orders added and changed, and the payments of all its orders."""
        total = F.coalesce(F.sum("total_payment_value"), F.lit(0)).cast("decimal(22,2)")
        return rows.groupBy(day_of("order_date").alias("day"), "order_date").agg(
            F.count_if(F.col("change") == ADDED).alias("added_orders"),
            F.count_if(F.col("change") == CHANGED).alias("changed_orders"),
            total.alias("total_payment_value"),
        )


def replay_order_fact(spark: SparkSession, folder: str, path: str, runs: list[dt.datetime]) -> DataFrame:
    """Refresh the order fact at each of ``runs`` with what had arrived by then; return the changes of all runs."""
    sources, fact, since = Sources(spark, folder), OrderFact(spark, path), None
    for run in runs:
        touched = arrived_orders(sources, since, run) if since else None
        fact.refresh(SeenBy(sources, run), f"{run:%Y-%m-%d}", touched)
        since = run
    return fact.changes().select(
        F.col("run").cast("date").alias("run_date"), "order_date", "added_orders", "changed_orders", "total_payment_value"
    )
