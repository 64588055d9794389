"""Two scheduled days of the warehouse, end to end."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lojastar.operators.staging import current_orders
from lojastar.plans.marts import Warehouse
from lojastar.plans.refresh import (
    HISTORY,
    RAW_RATES,
    RawLayer,
    backfill,
    read_history,
    read_items,
    refresh_day,
    refresh_items,
)
from lojastar.schemas import LOAD_DAY, SOURCES
from lojastar.sources import loads
from lojastar.sources.raw import Sources
from lojastar.streaming import fx_feed
from tests.shop import write_shop


def test_two_days_build_on_each_other(spark, sf0001, scratch):
    days = ["2018-08-14", "2018-08-15"]
    for day in days:
        report = refresh_day(spark, sf0001, scratch, day)
    assert report.count() == 63
    assert set(r.status for r in report.collect()) <= {"pass", "warn", "error"}

    src = Sources(spark, sf0001)
    raw_orders = loads.read_raw_orders(spark, f"{scratch}/raw")
    assert {r[0] for r in raw_orders.select(LOAD_DAY).distinct().collect()} <= set(days)
    # Exactly the current orders purchased on those days.
    want = loads.day_orders(src.shop_orders, days[0]).unionByName(
        loads.day_orders(src.shop_orders, days[1])
    ).drop("extracted_at")
    assert raw_orders.exceptAll(want).count() == 0 and want.exceptAll(raw_orders).count() == 0

    # The rate table holds the seeded rates plus the days' answers.
    rates = fx_feed.read_rates(spark, f"{scratch}/raw/{RAW_RATES}")
    assert rates.select("rate_date").distinct().count() == rates.count()
    assert rates.count() >= src.usd_brl_rates.count()

    # One history run per day, each stamped at the end of its day.
    runs = sorted(n for n in os.listdir(f"{scratch}/{HISTORY}") if n.startswith("as_of="))
    assert runs == ["as_of=2018-08-15T000000", "as_of=2018-08-16T000000"]
    history = read_history(spark, f"{scratch}/{HISTORY}")
    assert history.select("order_id").distinct().count() == raw_orders.count()
    open_versions = history.where(F.col("valid_to").isNull())
    assert open_versions.select("order_id").distinct().count() == open_versions.count()


def test_repeated_day_changes_nothing(spark, sf0001, scratch):
    reports, histories = [], []
    for _ in range(2):
        reports.append(sorted(refresh_day(spark, sf0001, scratch, "2018-08-14").collect()))
        (run,) = [n for n in os.listdir(f"{scratch}/{HISTORY}") if n.startswith("as_of=")]
        histories.append(sorted(read_history(spark, f"{scratch}/{HISTORY}").collect(), key=str))
    assert histories[0]
    assert reports[0] == reports[1] and histories[0] == histories[1]


def test_order_moved_to_an_earlier_day_counts_once(spark, scratch):
    """Rows are made up for the test."""
    def load(purchased, extracted, day):
        row = ("a", "c", "created", f"{purchased} 10:00:00", None, None, None, None, extracted)
        orders = spark.createDataFrame([row], SOURCES["shop_orders"])
        lines = spark.createDataFrame([("a", "1", "p", "s", "2017-02-01 00:00:00", "5.00", "1.00")], SOURCES["order_lines"])
        loads.load_day(orders, lines, day, scratch)

    load("2017-01-06", dt.datetime(2017, 1, 7), "2017-01-06")
    load("2017-01-05", dt.datetime(2017, 1, 8), "2017-01-05")
    raw = RawLayer(spark, scratch)
    assert [r.order_purchase_timestamp[:10] for r in current_orders(raw.shop_orders).collect()] == ["2017-01-05"]
    assert raw.order_lines.count() == 1


def test_item_fact_built_day_by_day_equals_a_full_build(spark, sf0001, scratch):
    """Days are loaded out of order and one of them twice."""
    days = ["2017-11-25", "2017-11-24", "2017-11-25", "2017-11-20"]
    src = Sources(spark, sf0001)
    loads.full_refresh(spark, sf0001, f"{scratch}/raw")
    for day in days:
        loads.load_day(src.shop_orders, src.order_lines, day, f"{scratch}/raw")
        refresh_items(spark, scratch, [day])
    built = read_items(spark, scratch)
    full = Warehouse(spark, sf0001).fct_order_items.where(F.col("order_date").isin(*days)).select(built.columns)
    assert not built.isEmpty()
    assert sorted(built.collect()) == sorted(full.collect())


def test_item_fact_follows_an_order_to_another_day(spark, scratch):
    """Rows are made up for the test."""
    write_shop(spark, f"{scratch}/shop")
    loads.full_refresh(spark, f"{scratch}/shop", f"{scratch}/raw")
    for purchased, extracted in (("2017-01-06", dt.datetime(2017, 1, 7)), ("2017-01-05", dt.datetime(2017, 1, 8))):
        row = ("a", "c", "created", f"{purchased} 10:00:00", None, None, None, None, extracted)
        orders = spark.createDataFrame([row], SOURCES["shop_orders"])
        line = ("a", "1", "p1", "s1", "2017-02-01 00:00:00", "5.00", "1.00")
        loads.load_day(orders, spark.createDataFrame([line], SOURCES["order_lines"]), purchased, f"{scratch}/raw")
        refresh_items(spark, scratch, [purchased])
        assert [str(r.order_date) for r in read_items(spark, scratch).collect()] == [purchased]


def test_repeated_backfill_changes_nothing(spark, sf0001, scratch):
    reports = [
        sorted(backfill(spark, sf0001, scratch, "2017-11-23", "2017-11-25").collect()) for _ in range(2)
    ]
    assert reports[0] == reports[1] and len(reports[0]) == 3
    assert sum(r.fact_lines for r in reports[0]) > 0
