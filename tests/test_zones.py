"""Results do not depend on the session time zone, daylight-saving gaps included."""

from __future__ import annotations

import datetime as dt

import pytest

from lojastar.functions.temporal import seconds_between
from lojastar.operators import scd2
from lojastar.plans import jobs
from tests.shop import ORDERS, oid, write_shop

ZONES = ["UTC", "America/Sao_Paulo", "Asia/Kolkata"]


@pytest.fixture()
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def use(name: str) -> None:
        spark.conf.set("spark.sql.session.timeZone", name)

    yield use
    spark.conf.set("spark.sql.session.timeZone", before)


def test_seconds_across_a_daylight_saving_gap(spark, zone):
    # 2017-10-15 00:30 does not exist on São Paulo clocks.
    df = spark.sql(
        "select timestamp_ntz'2017-10-14 12:00:00' a, timestamp_ntz'2017-10-15 00:30:00' b"
    )
    for name in ZONES:
        zone(name)
        assert df.select(seconds_between("a", "b")).first()[0] == 45000


def test_order_fact_is_zone_free(spark, zone, tmp_path):
    gap = [("o6", "c1", "delivered", "2017-10-14 12:00:00", "2017-10-15 00:30:00", "2017-10-20 00:00:00")]
    shop = write_shop(
        spark,
        str(tmp_path),
        shop_orders=[
            (oid(o), oid(c), s, p, None, None, d, e, dt.datetime(2017, 11, 1))
            for o, c, s, p, d, e in ORDERS + gap
        ],
    )
    results = {}
    for name in ZONES:
        zone(name)
        rows = jobs.fct_orders(spark, shop).drop("purchased_at").collect()
        results[name] = sorted(tuple(r) for r in rows)
    assert results["America/Sao_Paulo"] == results["UTC"] == results["Asia/Kolkata"]
    o6 = [r for r in results["UTC"] if r[0] == oid("o6")][0]
    assert o6[5] == pytest.approx(45000 / 86400)


def test_snapshot_stamps_are_zone_free(spark, zone):
    src = spark.createDataFrame(
        [("o1", "shipped", dt.datetime(2017, 1, 1))],
        "order_id string, order_status string, purchased_at timestamp_ntz",
    )
    as_of = dt.datetime(2017, 10, 15, 0, 30)
    for name in ZONES:
        zone(name)
        (row,) = scd2.snapshot_step(None, src, "order_id", ["order_status"], as_of).collect()
        assert row.valid_from == as_of
