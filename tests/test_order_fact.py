"""The order fact kept current over runs equals a full build after each of them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lojastar.plans import jobs
from lojastar.plans.marts import Warehouse
from lojastar.plans.order_fact import FACT_SCHEMA, OrderFact, SeenBy
from lojastar.plans.refresh import ORDERS, read_items, refresh_items, refresh_orders
from lojastar.schemas import SOURCES
from lojastar.sources import loads
from lojastar.sources.raw import Sources
from tests import shop


def rows(table) -> list:
    return sorted(table.collect(), key=str)


def files(path: str) -> dict[str, float]:
    """Data files under a folder with their times of change."""
    found = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found if "/day=" in f}


# New rows of one feed each, made up for the test: the orders they touch, and the days that change.
ARRIVALS = {
    "shop_orders": (
        [*[(shop.oid(o), shop.oid(c), s, p, "2017-01-06 11:00:00", None, d, e, shop.EXTRACTED)
           for o, c, s, p, d, e in shop.ORDERS],
         (shop.oid("o1"), shop.oid("c1"), "delivered", "2017-01-07 10:00:00", None, None, None, None,
          dt.datetime(2017, 3, 1))],
        ["o1"], {"2017-01-06", "2017-01-07"},
    ),
    "order_lines": (
        [(shop.oid(o), n, p, s, "2017-01-10 00:00:00", pr, fr)
         for o, n, p, s, pr, fr in [*shop.LINES, ("o2", "2", "p1", "s1", "7.00", "1.00")]],
        ["o2"], {"2017-01-08"},
    ),
    "order_payments": (
        [(shop.oid(o), q, t, i, v) for o, q, t, i, v in [*shop.PAYMENTS, ("o5", "1", "boleto", "1", "9.00")]],
        ["o5"], {"2017-01-09"},
    ),
    "order_reviews": (
        [(r, shop.oid(o), s, None, None, c, c) for r, o, s, c in [*shop.REVIEWS, ("r9", "o2", "4", "2017-02-01 00:00:00")]],
        ["o2"], {"2017-01-08"},
    ),
    "usd_brl_rates": (
        [(d, b, q, r, shop.LOADED) for d, b, q, r in [*shop.RATES, ("2017-01-08", "USD", "BRL", "3.30")]],
        [], {"2017-01-08"},
    ),
}


@pytest.mark.parametrize("feed", ARRIVALS)
def test_arrivals_change_only_their_days(spark, scratch, feed):
    table, orders, days = ARRIVALS[feed]
    fact = OrderFact(spark, f"{scratch}/fact")
    fact.refresh(Sources(spark, shop.write_shop(spark, f"{scratch}/one")), "1")
    before = files(fact.path)
    changed = Sources(spark, shop.write_shop(spark, f"{scratch}/two", **{feed: table}))
    ids = spark.createDataFrame([(shop.oid(o),) for o in orders], "order_id string")
    fact.refresh(changed, "2", ids)
    full = Warehouse(spark, changed).fct_orders
    assert rows(fact.read()) == rows(full.select(fact.read().columns))
    after = files(fact.path)
    assert before.items() <= after.items()  # nothing was overwritten
    assert {path.split("day=")[1].split("/")[0] for path in after.keys() - before.keys()} <= days
    fact.refresh(changed, "3", ids)
    assert files(fact.path) == after and fact.changes().where("run = '3'").isEmpty()


def test_orders_that_leave_the_sources_leave_the_fact(spark, scratch):
    fact = OrderFact(spark, f"{scratch}/fact")
    whole = Sources(spark, shop.write_shop(spark, f"{scratch}/one"))
    fact.refresh(whole, "1")
    less = SeenBy(whole, dt.datetime(2016, 1, 1))  # nothing had arrived yet
    fact.refresh(less, "2", spark.createDataFrame([], "order_id string"), ["2017-01-09"])
    assert {r.order_id for r in fact.read().collect()} == {shop.oid(o) for o in ("o1", "o2", "o4")}


def test_stopped_run_is_run_again(spark, scratch, monkeypatch):
    fact = OrderFact(spark, f"{scratch}/fact")
    fact.refresh(Sources(spark, shop.write_shop(spark, f"{scratch}/one")), "1")
    held = rows(fact.read())
    changed = Sources(spark, shop.write_shop(spark, f"{scratch}/two", order_payments=ARRIVALS["order_payments"][0]))
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda rows, schema, make=spark.createDataFrame: (
            1 / 0 if "places" in str(schema) else make(rows, schema)))  # stops just before the run is logged
        with pytest.raises(ZeroDivisionError):
            fact.refresh(changed, "2")
    assert rows(fact.read()) == held and fact.changes().where("run = '2'").isEmpty()
    fact.refresh(changed, "2")
    assert rows(fact.read()) == rows(Warehouse(spark, changed).fct_orders)
    assert fact.changes().where("run = '2'").count() == 1


def test_monthly_runs_equal_full_builds(spark, sf0001, scratch):
    runs = [dt.datetime(2018, m, 1) for m in (8, 9, 10)]
    log = jobs.incremental_order_fact(spark, sf0001, scratch, runs[0].date(), runs[-1].date()).collect()
    held, want = {}, []
    for run in runs:
        full = {r.order_id: r for r in Warehouse(spark, SeenBy(Sources(spark, sf0001), run)).fct_orders.collect()}
        for day in {r.order_date for r in full.values()}:
            own = [r for r in full.values() if r.order_date == day]
            added = sum(r.order_id not in held for r in own)
            changed = sum(r.order_id in held and held[r.order_id] != r for r in own)
            if added or changed:
                want.append((run.date(), day, added, changed, sum(r.total_payment_value or 0 for r in own)))
        held = full
    assert sorted(map(tuple, log)) == sorted(want)
    assert {r.order_id: r for r in OrderFact(spark, scratch).read().collect()} == held


def test_facts_follow_an_order_over_three_days(spark, scratch):
    """An order moves from one day to the next, twice; the last day is not loaded. Rows are made up."""
    raw = f"{scratch}/raw"
    loads.full_refresh(spark, shop.write_shop(spark, f"{scratch}/shop"), raw)
    fx = Sources(spark, f"{scratch}/shop").usd_brl_rates
    fx.write.parquet(f"{raw}/fx_rates/initial")
    extracts = []
    lines = spark.createDataFrame([("a", "1", "p1", "s1", "2017-02-01 00:00:00", "5.00", "1.00")], SOURCES["order_lines"])
    for purchased, loaded in (("2017-01-05", "2017-01-05"), ("2017-01-06", "2017-01-06"), ("2017-01-07", "2017-01-06")):
        at = dt.datetime(2017, 2, 1 + len(extracts))
        extracts.append(("a", "c1", "created", f"{purchased} 10:00:00", None, None, None, None, at))
        loads.load_day(spark.createDataFrame(extracts, SOURCES["shop_orders"]), lines, loaded, raw)
        refresh_items(spark, scratch, [loaded])
        refresh_orders(spark, scratch, [loaded])
        found = [[str(r.order_date) for r in t.collect()] for t in
                 (read_items(spark, scratch), OrderFact(spark, f"{scratch}/{ORDERS}").read())]
        assert found == [[min(purchased, loaded)] if len(extracts) < 3 else ["2017-01-05"]] * 2
