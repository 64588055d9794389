"""Delivery times that the shop can promise at purchase, learnt from past deliveries.

A promise is the time within which nine in ten earlier parcels arrived that went the
same way: from the sellers' state to the buyer's. Ways with few deliveries take the time
of all parcels to the buyer's state, and states with few that of all parcels. The learnt
times are a table of at most one row for each pair of states, so they are saved once and
applied to any number of new orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.functions.temporal import days_between, ntz_literal
from lojastar.operators.staging import current_orders, type_orders

KEPT_SHARE = 0.9
# Ranks of the approximate percentile are off by at most one in this many deliveries.
ACCURACY = 10_000
# With fewer deliveries a way has no time of its own: the share kept would be off by over two points.
MIN_DELIVERIES = 200
# Of later purchases only the fast deliveries are known yet.
SETTLED_DAYS = 60

ANY = "any"
UNKNOWN = "unknown"
SEVERAL = "several"
WAY = ("customer_state", "seller_state")


def order_ways(orders: DataFrame, customers: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """The orders with the state of their buyer and that of their sellers, all staged."""
    states = lines.select("order_id", "seller_id").join(sellers.select("seller_id", "state"), "seller_id", "left")
    low, high = F.min("state"), F.max("state")
    origins = states.groupBy("order_id").agg(F.when(low == high, low).when(low < high, SEVERAL).alias("seller_state"))
    buyers = customers.select("customer_id", F.col("state").alias("customer_state"))
    found = orders.join(buyers, "customer_id", "left").join(origins, "order_id", "left")
    return found.withColumns({name: F.coalesce(name, F.lit(UNKNOWN)) for name in WAY})


def known_orders(shop_orders: DataFrame, at: dt.datetime) -> DataFrame:
    """The typed orders as their extracts before ``at`` show them, bought early enough to have arrived."""
    orders = type_orders(current_orders(shop_orders.where(F.col("extracted_at") < ntz_literal(at))))
    return orders.where(F.col("purchased_at") < ntz_literal(at - dt.timedelta(days=SETTLED_DAYS)))


def learn(past: DataFrame) -> DataFrame:
    """The time that most deliveries of each way kept, with ``any`` for all states.

    ``past`` comes from ``order_ways``. Every level is counted in one pass; a way that
    most parcels take is reduced to a summary of fixed size before the shuffle.
    """
    took = days_between("purchased_at", "delivered_to_customer_at")
    delivered = past.withColumn("took", took).where("took > 0")
    levels = delivered.rollup(*WAY).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx("took", KEPT_SHARE, ACCURACY).alias("promised_days"),
    )
    levels = levels.withColumns({name: F.coalesce(name, F.lit(ANY)) for name in WAY})
    return levels.where((F.col("deliveries") >= MIN_DELIVERIES) | (F.col("customer_state") == ANY))


def promise(times: DataFrame, orders: DataFrame) -> DataFrame:
    """order_id and promised_days of orders from ``order_ways``, by the ``times`` learnt before.

    Where no delivery is known at all, the shop's own estimate stands.
    """
    way, state = (
        times.where(condition).select(*keys, F.col("promised_days").alias(name))
        for name, keys, condition in (
            ("by_way", WAY, f"seller_state <> '{ANY}'"),
            ("by_state", WAY[:1], f"seller_state = '{ANY}' AND customer_state <> '{ANY}'"),
        )
    )
    by_all = times.where(F.col("customer_state") == ANY).agg(F.max("promised_days")).scalar()
    timed = orders.join(way, list(WAY), "left").join(state, WAY[0], "left")
    estimate = days_between("purchased_at", "estimated_delivery_at")
    return timed.select("order_id", F.coalesce("by_way", "by_state", by_all, estimate).alias("promised_days"))
