"""Rows of unwanted keys go before a table is shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.operators.key_filter import are_not_among, key_bits, may_be_among
from lojastar.plans.erasure import _marked
from lojastar.plans.order_fact import OrdersOf
from lojastar.sources.loads import day_lines, day_orders
from lojastar.sources.raw import Sources


@pytest.fixture()
def large_tables(spark):
    """Joins as for tables too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _joins(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_wanted_key_stays_and_few_others(spark):
    table = spark.range(20000).select(F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("k"), "id")
    bits = key_bits(table.where("id % 100 = 0"), "k")
    kept = {r.id for r in may_be_among(table, bits, "k").collect()}
    gone = {r.id for r in are_not_among(table, bits, "k").collect()}
    assert set(range(0, 20000, 100)) <= kept and len(kept) < 250
    assert kept | gone == set(range(20000)) and not kept & gone


def test_a_day_load_shuffles_no_other_days(spark, sf0001, large_tables):
    src = Sources(spark, sf0001)
    orders = day_orders(src.shop_orders, "2018-01-05")
    assert "BroadcastHashJoin" in _joins(orders) and "SortMergeJoin" not in _joins(orders)
    assert "LeftSemi" in _joins(day_lines(src.order_lines, orders))


def test_an_order_fact_run_shuffles_few_other_orders(spark, sf0001, large_tables):
    src = Sources(spark, sf0001)
    ids = src.shop_orders.select("order_id").distinct().limit(5)
    narrowed = OrdersOf(src, ids, key_bits(ids, "order_id")).order_lines
    assert "BroadcastHashJoin" in _joins(narrowed)


def test_rows_that_no_erasure_concerns_are_not_shuffled(spark, sf0001, large_tables):
    customers = Sources(spark, sf0001).shop_customers
    persons = customers.select("customer_unique_id").distinct().limit(5)
    marked = _marked(customers, persons)
    assert "LeftAnti" in _joins(marked)
    assert marked.where("erased").select("customer_unique_id").distinct().count() == 5
    assert marked.count() == customers.count()
