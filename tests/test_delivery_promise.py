"""Delivery promises are kept by nine in ten orders and use only what is known at purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lojastar.plans import delivery_promise as promises
from lojastar.plans import jobs
from lojastar.plans.marts import Warehouse
from lojastar.sources.raw import Sources

PAST = "order_id string, customer_state string, seller_state string, purchased_at timestamp_ntz, " \
    "delivered_to_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz"
START = dt.datetime(2018, 1, 1)


def _order(name, buyer, seller, days=None):
    arrived = START + dt.timedelta(days=days) if days else None
    return (name, buyer, seller, START, arrived, START + dt.timedelta(days=50))


def test_nine_in_ten_orders_keep_their_promise(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    orders = Warehouse(spark, Sources(spark, folder)).orders_enriched.where(F.col("purchased_at") >= "2018-07-01")
    judged = jobs.delivery_promise(spark, folder).join(orders, "order_id").select(
        "customer_state",
        "promised_days",
        (F.col("delivery_days") <= F.col("promised_days")).cast("int").alias("kept"),
        (F.col("delivery_days") - F.col("delivery_vs_estimate_days")).alias("estimated_days"),
    ).persist()
    assert judged.count() == orders.count()
    total = judged.agg(F.avg("kept"), F.min("promised_days"), F.avg("promised_days"), F.avg("estimated_days")).first()
    assert 0.87 <= total[0] <= 0.93
    assert 0 < total[1] and total[2] < total[3]
    states = judged.where("kept IS NOT NULL").groupBy("customer_state").agg(F.count("*").alias("n"), F.avg("kept").alias("kept"))
    assert all(0.85 <= row.kept <= 0.95 for row in states.where("n >= 1000").collect())
    judged.unpersist()


def test_ways_with_few_deliveries_take_the_time_of_their_state(spark):
    many = promises.MIN_DELIVERIES
    rows = [_order(f"a{i}", "SP", "RJ", 10) for i in range(many)]
    rows += [_order(f"b{i}", "SP", "MG", 4) for i in range(many - 1)]
    rows += [_order("c", "AC", "SP", 30), _order("d", "SP", "RJ")]
    times = promises.learn(spark.createDataFrame(rows, PAST))
    assert {(r.customer_state, r.seller_state) for r in times.collect()} == {("SP", "RJ"), ("SP", "any"), ("any", "any")}
    new = spark.createDataFrame([_order("1", "SP", "RJ"), _order("2", "SP", "MG"), _order("3", "AC", "unknown")], PAST)
    assert sorted(map(tuple, promises.promise(times, new).collect())) == [("1", 10.0), ("2", 10.0), ("3", 10.0)]
    # Without any delivery the estimate stands.
    nothing = promises.learn(spark.createDataFrame([], PAST))
    assert sorted(r.promised_days for r in promises.promise(nothing, new).collect()) == [50.0] * 3


def test_later_extracts_change_no_promise(spark, sf0001, scratch):
    src = Sources(spark, sf0001)
    late = F.col("extracted_at") >= F.lit("2018-07-01").cast("timestamp_ntz")
    changed = src.shop_orders.withColumns({
        "order_status": F.when(late, "canceled").otherwise(F.col("order_status")),
        "order_delivered_customer_date": F.when(late, "2018-12-31 00:00:00").otherwise(F.col("order_delivered_customer_date")),
    })
    changed.write.parquet(f"{scratch}/shop_orders.parquet")
    for name in ("shop_customers", "order_lines", "shop_sellers"):
        getattr(src, name).write.parquet(f"{scratch}/{name}.parquet")
    before, after = (jobs.delivery_promise(spark, folder).collect() for folder in (sf0001, scratch))
    assert sorted(before) == sorted(after)
