"""Erased persons leave no trace in stored tables, and totals stay."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lojastar.operators.releases import Releases
from lojastar.plans import reports
from lojastar.plans.erasure import erase_persons
from lojastar.plans.marts import Warehouse
from lojastar.sources.raw import Sources
from tests.shop import oid, write_shop

# Made up for the test: "u1" bought o1 and o2; review r1 is also filed under o4.
REVIEWS = [
    ("r1", oid("o1"), "5", "private", None, "2017-01-17 00:00:00", "2017-01-17 00:00:00"),
    ("r1", oid("o4"), "5", None, "private", "2017-01-17 00:00:00", "2017-01-17 00:00:00"),
    ("r2", oid("o2"), "1", None, None, "2017-01-17 00:00:00", "2017-01-17 00:00:00"),
    ("r3", oid("o3"), "4", "public", "", "2017-01-17 00:00:00", "2017-01-17 00:00:00"),
]


class ErasedSources:
    """The sources with the raw tables of a store in the place of two of them."""

    def __init__(self, sources, raw):
        self.sources = sources
        self.tables = {"shop_customers": raw.read("customers"), "order_reviews": raw.read("order_reviews")}

    def __getattr__(self, name):
        return self.tables.get(name) or getattr(self.sources, name)


def _stored_text(folder: str) -> str:
    files = [f"{root}/{name}" for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return " ".join(str(pq.ParquetFile(path).read().to_pylist()) for path in files)


@pytest.fixture()
def shop(spark, scratch):
    src = Sources(spark, write_shop(spark, f"{scratch}/shop", order_reviews=REVIEWS))
    raw, marts = Releases(spark, f"{scratch}/store/raw"), Releases(spark, f"{scratch}/store/marts")
    wh = Warehouse(spark, src)
    for release in ("1", "2"):
        raw.publish(release, {"customers": src.shop_customers, "order_reviews": src.order_reviews, "sellers": src.shop_sellers})
        marts.publish(release, {name: wh.table(name) for name in ("dim_customers", "fct_orders", "dim_sellers")})
    return wh, raw, marts, f"{scratch}/store"


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_erasure_leaves_no_trace_and_keeps_totals(spark, shop):
    wh, raw, marts, folder = shop
    persons = spark.createDataFrame([("u1",), ("nobody",), (None,)], "customer_unique_id string")
    assert "u1" in _stored_text(folder) and "private" in _stored_text(folder)
    before = [_rows(report(marts.read("fct_orders"))) for report in (reports.total_orders, reports.total_gmv)]
    report = erase_persons(raw, marts, wh.stg_orders, persons, "3")
    assert [tuple(row) for row in report.collect()] == [
        ("customers", 4, 2, 0), ("order_reviews", 4, 0, 2), ("dim_customers", 3, 1, 0), ("fct_orders", 5, 0, 2),
    ]
    stored = _stored_text(folder)
    assert "'u1'" not in stored and "private" not in stored and "public" in stored
    assert before == [_rows(report(marts.read("fct_orders"))) for report in (reports.total_orders, reports.total_gmv)]
    # The marts are what a build from the new raw tables gives; other tables are still there.
    rebuilt = Warehouse(spark, ErasedSources(wh.src, raw))
    for name in ("dim_customers", "fct_orders", "dim_sellers"):
        assert _rows(marts.read(name)) == _rows(rebuilt.table(name))
    assert raw.read("sellers").count() == 2
    again = erase_persons(raw, marts, wh.stg_orders, persons, "4").collect()
    assert all(row.deleted_rows == row.changed_rows == 0 for row in again)


def test_a_stopped_erasure_is_run_again(spark, shop, monkeypatch):
    wh, raw, marts, folder = shop
    persons = spark.createDataFrame([("u1",)], "customer_unique_id string")
    with monkeypatch.context() as patch:
        # The marts switch to the new release, but the run ends before old slots are emptied.
        patch.setattr(Releases, "_empty", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_persons(raw, marts, wh.stg_orders, persons, "3")
    assert "private" in _stored_text(folder)
    erase_persons(raw, marts, wh.stg_orders, persons, "3")
    stored = _stored_text(folder)
    assert "'u1'" not in stored and "private" not in stored
