"""Loads that bad rows don't stop: rows fit for the warehouse go on, the others wait with their reasons.

Each run takes a delivery of new rows of the four order feeds and checks them together
with the rows that earlier runs put in quarantine. So a payment that came before its
order is let in by the run that brings the order. Of each order only the latest
extract counts; one that is unfit leaves the order as it was last accepted.

The rows of a run stay invisible until all its tables are written and the run is
logged, so a stopped run is simply run again. Runs never rewrite accepted rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.operators.staging import MONEY, current_orders
from lojastar.plans import suite
from lojastar.schemas import SOURCES
from lojastar.session import write_all
from lojastar.sources.raw import read_table

TIME = "timestamp_ntz"


class Feed(NamedTuple):
    """How the rows of one feed are told apart and typed."""

    source: str
    part_id: str | None
    types: Mapping[str, str]
    blank_is_null: tuple[str, ...]


_ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
_REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")

FEEDS = {
    "orders": Feed("shop_orders", None, dict.fromkeys(_ORDER_TIMES, TIME), _ORDER_TIMES),
    "order_items": Feed(
        "order_lines",
        "order_item_id",
        {"order_item_id": "int", "shipping_limit_date": TIME, "price": MONEY, "freight_value": MONEY},
        ("shipping_limit_date",),
    ),
    "order_payments": Feed(
        "order_payments",
        "payment_sequential",
        {"payment_sequential": "int", "payment_installments": "int", "payment_value": MONEY},
        (),
    ),
    "order_reviews": Feed(
        "order_reviews",
        "review_id",
        {"review_score": "int", **dict.fromkeys(_REVIEW_TIMES, TIME)},
        ("review_score", *_REVIEW_TIMES),
    ),
}

# Text columns where a missing value is no better than an unknown one.
LISTED = {"order_status": suite.ORDER_STATUSES, "payment_type": suite.PAYMENT_TYPES}
BOUNDS = {check.column: (check.low, check.high) for check in suite.BETWEEN_CHECKS}


def _text(feed: Feed, name: str) -> Column:
    return F.nullif(F.col(name), F.lit("")) if name in feed.blank_is_null else F.col(name)


def _any(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds; one that is NULL doesn't."""
    return reduce(or_, [F.coalesce(condition, F.lit(False)) for condition in conditions], F.lit(False))


def _reasons(feed: Feed, orphan: Column) -> Column:
    """The reasons why a row is unfit, empty for a fit one."""
    typed = {name: _text(feed, name).try_cast(to) for name, to in feed.types.items()}
    unreadable = [_text(feed, name).isNotNull() & value.isNull() for name, value in typed.items()]
    columns = SOURCES[feed.source].fieldNames()
    wrong = [~F.coalesce(F.col(name).isin(*LISTED[name]), F.lit(False)) for name in LISTED if name in columns]
    wrong += [~typed[name].between(*BOUNDS[name]) for name in typed if name in BOUNDS]
    found = {
        "unreadable": _any(unreadable),
        "order_id": _any([~F.col("order_id").rlike(suite.ORDER_ID_PATTERN)]),
        "value": _any(wrong),
        "orphan": orphan,
    }
    return F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in found.items()]))


class Quarantine:
    """The accepted and the quarantined rows under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def runs(self) -> list[str]:
        """The finished runs, oldest first."""
        return sorted(row.run for row in read_table(self.spark, f"{self.path}/log", "run string").collect())

    def accepted(self, table: str) -> DataFrame:
        """All rows let in so far, with the columns of their feed."""
        return self._accepted(table, self.runs())

    def quarantined(self, table: str) -> DataFrame:
        """The rows that the last run kept back, whole and as often as they came, with their ``reasons``."""
        return self._quarantined(table, self.runs()[-1:])

    def load(self, delivery: Mapping[str, DataFrame], run: str) -> None:
        """Check new rows of the feeds, by table name, and all rows in quarantine.

        A feed may be missing from a delivery. Names of runs must sort by age.
        """
        finished = self.runs()
        if finished and run <= finished[-1]:
            raise ValueError(f"run {run} does not follow {finished[-1]}")

        def candidates(table: str) -> DataFrame:
            waiting = self._quarantined(table, finished[-1:]).drop("reasons")
            return waiting.unionByName(delivery[table]) if table in delivery else waiting

        self._load_orders(candidates("orders"), finished, run)
        known = self._accepted("orders", [*finished, run]).select("order_id").distinct()
        known = known.withColumn("known", F.lit(True))

        def load_part(table: str) -> None:
            rows = candidates(table).join(known, "order_id", "left")
            self._write(rows.withColumn("reasons", _reasons(FEEDS[table], F.col("known").isNull())), table, run)

        write_all([lambda table=table: load_part(table) for table in FEEDS if table != "orders"])
        log = self.spark.createDataFrame([(run,)], "run string")
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def report(self) -> DataFrame:
        """One row for each quarantined record and reason, with the number of copies of the record."""
        found = None
        for table, feed in FEEDS.items():
            part_id = F.col(feed.part_id) if feed.part_id else F.lit(None).cast("string")
            rows = self.quarantined(table).select(
                F.lit(table).alias("table_name"),
                "order_id",
                part_id.alias("part_id"),
                F.explode("reasons").alias("reason"),
            )
            found = rows if found is None else found.unionByName(rows)
        return found.groupBy("table_name", "order_id", "part_id", "reason").agg(F.count("*").alias("raw_rows"))

    def _load_orders(self, extracts: DataFrame, finished: list[str], run: str) -> None:
        latest = current_orders(extracts, stamped=True)
        self._write(latest.withColumn("reasons", _reasons(FEEDS["orders"], F.lit(False))), "orders", run)
        # The few unfit ones find their copies again, unless a later extract was accepted before.
        unfit = self._rows("orders", [run], fit=False).select("order_id", "extracted_at", "reasons").alias("u")
        newer = self._accepted("orders", finished).select("order_id", "extracted_at").alias("n")
        same_order = F.col("u.order_id").eqNullSafe(F.col("n.order_id"))
        unfit = unfit.join(newer, same_order & (F.col("n.extracted_at") > F.col("u.extracted_at")), "left_anti")
        copies = extracts.alias("e").join(
            unfit,
            F.col("e.order_id").eqNullSafe(F.col("u.order_id")) & F.col("e.extracted_at").eqNullSafe(F.col("u.extracted_at")),
        )
        self._write(copies.select("e.*", "u.reasons"), "unfit_orders", run)

    def _write(self, rows: DataFrame, folder: str, run: str) -> None:
        """One pass over the rows, which parts the fit from the unfit."""
        parted = rows.withColumn("fit", F.size("reasons") == 0)
        parted.drop("known").write.mode("overwrite").partitionBy("fit").parquet(f"{self.path}/{folder}/run={run}")

    def _rows(self, folder: str, runs: list[str], fit: bool) -> DataFrame:
        source = FEEDS["orders" if folder == "unfit_orders" else folder].source
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SOURCES[source])
        schema = f"{columns}, reasons array<string>, run string, fit boolean"
        rows = read_table(self.spark, f"{self.path}/{folder}", schema)
        return rows.where(F.col("run").isin(runs) & (F.col("fit") == fit)).drop("run", "fit")

    def _accepted(self, table: str, runs: list[str]) -> DataFrame:
        return self._rows(table, runs, fit=True).drop("reasons")

    def _quarantined(self, table: str, runs: list[str]) -> DataFrame:
        return self._rows("unfit_orders" if table == "orders" else table, runs, fit=False)


QUARANTINE_SQL = """
WITH latest AS (SELECT * FROM shop_orders s
  WHERE extracted_at = (SELECT max(extracted_at) FROM shop_orders o WHERE o.order_id = s.order_id)),
orders AS (SELECT 'orders' AS table_name, order_id, NULL AS part_id,
  [x for x in [nullif(order_purchase_timestamp, ''), nullif(order_approved_at, ''),
    nullif(order_delivered_carrier_date, ''), nullif(order_delivered_customer_date, ''),
    nullif(order_estimated_delivery_date, '')] if x IS NOT NULL AND try_cast(x AS TIMESTAMP) IS NULL] <> [] AS unreadable,
  order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
    AS wrong FROM latest),
good AS (SELECT order_id FROM orders WHERE NOT unreadable AND NOT wrong AND regexp_full_match(order_id, '[0-9a-f]{32}')),
checked AS (
  SELECT *, false AS orphan FROM orders
  UNION ALL SELECT *, order_id NOT IN (SELECT order_id FROM good) FROM (
    SELECT 'order_items' AS table_name, order_id, order_item_id,
      try_cast(order_item_id AS INTEGER) IS NULL OR try_cast(price AS DECIMAL(12,2)) IS NULL
      OR try_cast(freight_value AS DECIMAL(12,2)) IS NULL
      OR (shipping_limit_date <> '' AND try_cast(shipping_limit_date AS TIMESTAMP) IS NULL),
      coalesce(try_cast(price AS DECIMAL(12,2)) NOT BETWEEN 0 AND 100000, false)
      OR coalesce(try_cast(freight_value AS DECIMAL(12,2)) NOT BETWEEN 0 AND 10000, false) FROM order_lines
    UNION ALL SELECT 'order_payments', order_id, payment_sequential,
      try_cast(payment_sequential AS INTEGER) IS NULL OR try_cast(payment_installments AS INTEGER) IS NULL
      OR try_cast(payment_value AS DECIMAL(12,2)) IS NULL,
      payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
      OR coalesce(try_cast(payment_value AS DECIMAL(12,2)) NOT BETWEEN 0 AND 100000, false) FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id, review_id,
      (review_score <> '' AND try_cast(review_score AS INTEGER) IS NULL)
      OR (review_creation_date <> '' AND try_cast(review_creation_date AS TIMESTAMP) IS NULL)
      OR (review_answer_timestamp <> '' AND try_cast(review_answer_timestamp AS TIMESTAMP) IS NULL),
      coalesce(try_cast(review_score AS INTEGER) NOT BETWEEN 1 AND 5, false) FROM order_reviews)),
found AS (SELECT *, unnest([CASE WHEN unreadable THEN 'unreadable' END, CASE WHEN wrong THEN 'value' END,
  CASE WHEN orphan THEN 'orphan' END,
  CASE WHEN NOT regexp_full_match(order_id, '[0-9a-f]{32}') THEN 'order_id' END]) AS reason FROM checked)
SELECT table_name, order_id, part_id, reason, CAST(count(*) AS BIGINT) AS raw_rows
FROM found WHERE reason IS NOT NULL GROUP BY ALL"""
