"""Hot keys and masses of copies give the same answers as the reference SQL.

The rows are made up for the test: one order line copied many times, one
order with many lines and many extracts, and one seller holding most lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lojastar.plans import jobs
from lojastar.plans.oracle import ORACLE_SQL
from tests.compare import compare, duck_rows
from tests.shop import oid, write_shop


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    hot = oid("hot")
    copies = [(hot, "1", "p1", "s1", "2017-01-10 00:00:00", "10.00", "1.00")] * 600
    many = [(hot, str(n), "p2", "s1", "2017-01-10 00:00:00", "2.50", "0.50") for n in range(2, 300)]
    others = [
        (oid(f"o{i}"), "1", "p1", "s2" if i % 2 else "s1", "2017-01-11 00:00:00", "5.00", "0.00")
        for i in range(1, 60)
    ]
    extracts = [
        (hot, oid("c1"), s, "2017-01-06 10:00:00", None, None, d, "2017-01-20 00:00:00",
         dt.datetime(2017, 1, 6) + dt.timedelta(hours=h))
        for h, (s, d) in enumerate([("created", None)] * 150 + [("delivered", "2017-01-12 10:00:00")])
    ]
    orders = extracts + [
        (oid(f"o{i}"), oid("c1"), "delivered", "2017-01-09 10:00:00", None, None,
         "2017-01-25 10:00:00" if i % 3 else None, "2017-01-20 00:00:00", dt.datetime(2017, 2, 1))
        for i in range(1, 60)
    ]
    return write_shop(
        spark,
        str(tmp_path_factory.mktemp("skewed")),
        order_lines=copies + many + others,
        shop_orders=orders,
    )


@pytest.mark.parametrize(
    "name",
    ["fct_orders", "fct_order_items", "seller_on_time_rate", "check_unique", "order_item_rollup", "top_categories"],
)
def test_skewed_inputs_match_reference_sql(spark, skewed, name):
    df = getattr(jobs, name)(spark, skewed)
    cols, rows = duck_rows(skewed, ORACLE_SQL[name])
    assert compare(df, cols, rows) == []


def test_hot_order_rolls_up_once(spark, skewed):
    rollup = {r.order_id: r for r in jobs.order_item_rollup(spark, skewed).collect()}
    hot = rollup[oid("hot")]
    # 600 copies of line 1 count once, plus 298 distinct lines.
    assert hot.item_count == 299
    assert str(hot.items_price) == str(10 + 298 * 2.5) + "0"
