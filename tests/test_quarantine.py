"""Order feeds are split into rows that the warehouse can take and rows that wait."""

from __future__ import annotations

import datetime as dt

import pytest

from lojastar.operators import staging
from lojastar.plans.quarantine import FEEDS, Quarantine
from lojastar.schemas import SOURCES
from lojastar.sources.raw import Sources
from tests.shop import oid, write_shop


def _rows(spark, table, *rows):
    return spark.createDataFrame(list(rows), SOURCES[FEEDS[table].source])


def _order(name, day, status="delivered", bought="2017-01-06 10:00:00", order_id=None):
    return (order_id or oid(name), oid("c1"), status, bought, None, "", None, None, dt.datetime(2017, 2, day))


def _found(store):
    return {(r.table_name, r.order_id, r.part_id, r.reason): r.raw_rows for r in store.report().collect()}


def test_every_reason_and_what_is_exempt(spark, scratch):
    store = Quarantine(spark, scratch)
    good, bad_time, odd_id = oid("good"), oid("bad"), oid("x").upper()
    store.load(
        {
            "orders": _rows(
                spark, "orders",
                _order("good", 1, status="nonsense"), _order("good", 2),
                _order("bad", 1, bought="yesterday"), _order("bad", 1, bought="yesterday"),
                _order("", 1, status="DELIVERED", order_id=odd_id),
            ),
            "order_items": _rows(
                spark, "order_items",
                (good, "1", "p", "s", "", "10.00", "0"),
                (good, "2", "p", "s", None, "", "10001"),
                (good, "3", "p", "s", "soon", "100000.01", "1"),
                (bad_time, "1", "p", "s", "", "1", "1"), (bad_time, "1", "p", "s", "", "1", "1"),
            ),
            "order_payments": _rows(
                spark, "order_payments",
                (good, "1", "voucher", "1", "5"), (good, "2", "cash", "1", "5"), (good, "3", "boleto", "", "5"),
            ),
            "order_reviews": _rows(
                spark, "order_reviews",
                ("r1", good, "", None, None, "", ""), ("r2", good, "6", None, None, "", ""),
                ("r3", good, "good", None, None, "", ""),
            ),
        },
        "1",
    )
    assert _found(store) == {
        ("orders", bad_time, None, "unreadable"): 2,
        ("orders", odd_id, None, "order_id"): 1,
        ("orders", odd_id, None, "value"): 1,
        ("order_items", good, "2", "unreadable"): 1,
        ("order_items", good, "2", "value"): 1,
        ("order_items", good, "3", "unreadable"): 1,
        ("order_items", good, "3", "value"): 1,
        ("order_items", bad_time, "1", "orphan"): 2,
        ("order_payments", good, "2", "value"): 1,
        ("order_payments", good, "3", "unreadable"): 1,
        ("order_reviews", good, "r2", "value"): 1,
        ("order_reviews", good, "r3", "unreadable"): 1,
    }
    assert [r.review_id for r in store.accepted("order_reviews").collect()] == ["r1"]


def test_waiting_rows_are_let_in_once_their_order_is_fit(spark, scratch):
    store = Quarantine(spark, scratch)
    payment = _rows(spark, "order_payments", (oid("late"), "1", "voucher", "1", "5"))
    store.load({"orders": _rows(spark, "orders", _order("late", 1, bought="?")), "order_payments": payment}, "1")
    assert store.accepted("order_payments").count() == 0
    store.load({}, "2")
    assert len(_found(store)) == 2
    store.load({"orders": _rows(spark, "orders", _order("late", 2))}, "3")
    assert _found(store) == {}
    assert store.accepted("order_payments").collect() == payment.collect()
    # A later unfit extract waits; the order and its parts stay as they were accepted.
    store.load({"orders": _rows(spark, "orders", _order("late", 3, status="?"), _order("late", 3, status="?"))}, "4")
    assert _found(store) == {("orders", oid("late"), None, "value"): 2}
    assert store.accepted("orders").count() == store.accepted("order_payments").count() == 1
    # One that is older than what was accepted is of no interest any more.
    store.load({"orders": _rows(spark, "orders", _order("late", 5))}, "5")
    store.load({"orders": _rows(spark, "orders", _order("late", 4, status="?"))}, "6")
    assert _found(store) == {}
    with pytest.raises(ValueError, match="does not follow"):
        store.load({}, "6")


def test_a_stopped_run_shows_nothing_and_can_be_repeated(spark, scratch):
    store = Quarantine(spark, f"{scratch}/store")
    src = Sources(spark, write_shop(spark, f"{scratch}/shop"))
    delivery = {table: getattr(src, feed.source) for table, feed in FEEDS.items()}
    broken = delivery | {"order_reviews": delivery["order_reviews"].selectExpr("*", "1 AS unexpected")}
    with pytest.raises(Exception, match="(?i)column"):
        store.load(broken, "1")
    assert store.accepted("orders").count() == 0
    store.load(delivery, "1")
    assert store.accepted("orders").count() == 5


def test_staging_takes_every_accepted_row_and_none_is_lost(spark, data_dir, scratch):
    src = Sources(spark, f"{data_dir}/sf0.001")
    store = Quarantine(spark, scratch)
    store.load({table: getattr(src, feed.source) for table, feed in FEEDS.items()}, "1")
    for table in ("order_items", "order_payments", "order_reviews"):
        kept = store.accepted(table).unionByName(store.quarantined(table).drop("reasons"))
        source = getattr(src, FEEDS[table].source)
        assert kept.exceptAll(source).isEmpty() and source.exceptAll(kept).isEmpty()
    stages = {
        "orders": staging.stg_orders,
        "order_items": staging.stg_order_items,
        "order_payments": staging.stg_payments,
        "order_reviews": staging.stg_reviews,
    }
    for table, stage in stages.items():
        stage(store.accepted(table)).write.format("noop").mode("overwrite").save()
