"""Hand-worked answers on the tiny shop."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lojastar.operators.releases import Releases
from lojastar.plans import jobs
from tests.shop import oid, write_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def _by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_order_fact(spark, shop):
    f = _by_order(jobs.fct_orders(spark, shop))
    assert len(f) == 5
    o1, o2, o3, o4, o5 = (f[oid(n)] for n in ("o1", "o2", "o3", "o4", "o5"))
    # Two lines and two reviews do not fan out; the highest score wins.
    assert o1["item_count"] == 2 and o1["items_price"] == Decimal("145.00")
    assert o1["total_payment_value"] == Decimal("160.00") and o1["review_score"] == 5
    assert o1["delivery_days"] == pytest.approx(10.5)
    assert o1["delivery_vs_estimate_days"] == pytest.approx(-3.0833333333)
    assert o1["delivered_on_time"] is True
    assert o1["brl_per_usd"] == Decimal("3.200000")
    assert o1["total_payment_value_usd"] == Decimal("50.00")
    # Sunday takes Friday's rate; 10 / 3.2 = 3.125 rounds half away to 3.13;
    # delivery at 06:00 on the estimated day is late.
    assert o2["brl_per_usd"] == Decimal("3.200000")
    assert o2["total_payment_value_usd"] == Decimal("3.13")
    assert o2["delivery_days"] == pytest.approx(11.75)
    assert o2["delivery_vs_estimate_days"] == pytest.approx(0.25)
    assert o2["delivered_on_time"] is False
    # Delivered without a delivery time: no measures.
    assert o3["delivery_days"] is None and o3["delivered_on_time"] is None
    assert o3["total_payment_value_usd"] == Decimal("20.00")
    # Before the first rate, no customer, no lines.
    assert o4["brl_per_usd"] is None and o4["total_payment_value_usd"] is None
    assert o4["item_count"] == 0 and o4["items_price"] is None
    assert o4["customer_key"] is not None and o4["customer_state"] is None
    # No estimate: late; no payment.
    assert o5["delivery_days"] == pytest.approx(2.0)
    assert o5["delivery_vs_estimate_days"] is None and o5["delivered_on_time"] is False
    assert o5["total_payment_value"] is None


def test_dashboard_totals(spark, shop):
    assert jobs.total_gmv(spark, shop).first()["gmv"] == Decimal("265")
    assert jobs.total_orders(spark, shop).first()["orders"] == 5
    cats = {r["product_category"]: r["revenue"] for r in jobs.top_categories(spark, shop).collect()}
    assert cats == {
        "beauty": Decimal("175.00"),
        "pc_gamer": Decimal("50.00"),
        "unknown": Decimal("10.00"),
    }


def test_person_dimension_mixes_state_and_city(spark, shop):
    d = {r["customer_unique_id"]: r for r in jobs.dim_customers(spark, shop).collect()}
    assert d["u1"]["order_account_count"] == 2
    assert (d["u1"]["customer_state"], d["u1"]["customer_city"]) == ("SP", "niteroi")


def test_checks_grade_the_shop(spark, shop):
    report = {
        (r["model"], r["check_name"], r["column_name"]): r
        for r in jobs.quality_report(spark, shop).collect()
    }
    assert len(report) == 63
    delivered = report[("stg_orders", "check_delivered_has_date", None)]
    assert (delivered["failures"], delivered["status"]) == (1, "warn")
    rel = report[("fct_orders", "check_relationships", "customer_key")]
    assert (rel["failures"], rel["status"]) == (1, "error")
    mean = report[("fct_orders", "check_mean_between", "review_score")]
    assert (mean["failures"], mean["status"]) == (1, "error")
    assert jobs.check_mean_between(spark, shop).first()["mean"] == pytest.approx(3.0)


def released(spark, folder) -> set[str]:
    """The tables that readers find in a folder of releases."""
    state = Releases(spark, folder).state()
    return set(state.releases[state.current])


def test_gate_blocks_marts_built_from_an_error(spark, shop, scratch):
    report = jobs.quality_gate_job(spark, shop, out=scratch)
    assert report.count() == 63
    published = released(spark, scratch)
    # fct_orders fails its own checks; the dimensions it does not feed pass.
    assert "fct_orders" not in published
    assert {"dim_sellers", "dim_dates", "fct_payments", "dim_products"} <= published


def test_geography_weights_repeated_points(spark, shop):
    (g,) = jobs.dim_geography(spark, shop).collect()
    assert g["latitude"] == pytest.approx((-22.9 * 2 - 23.0) / 3)
    # Greatest by code point, each on its own: 'sp' > 'SP', 'campinas' > 'Campinas'.
    assert (g["state"], g["city"]) == ("sp", "campinas")


def test_products_fall_back_to_source_or_unknown(spark, shop):
    d = {r["product_id"]: r for r in jobs.dim_products(spark, shop).collect()}
    assert d["p1"]["product_category"] == "beauty"
    assert d["p2"]["product_category"] == "pc_gamer"
    assert d["p2"]["product_weight_g"] == Decimal("2000.5000")
    assert d["p3"]["product_category"] == "unknown"
    assert d["p3"]["product_photos_qty"] is None


def test_rates_fill_weekends(spark, shop):
    days = {str(r["date_day"]): r["brl_per_usd"] for r in jobs.dim_fx_rates(spark, shop).collect()}
    assert "2017-01-05" not in days
    assert days["2017-01-07"] == days["2017-01-08"] == Decimal("3.200000")
    assert days["2018-12-31"] == Decimal("3.250000")
    assert len(days) == (365 - 5) + 365  # 2017-01-06 .. 2018-12-31


def test_reviews_keep_line_breaks(spark, shop):
    msgs = {r["review_comment_message"] for r in jobs.stg_reviews(spark, shop).collect()}
    assert msgs == {"bom\r\nproduto"}


def test_collation_changes_the_greatest_city(spark):
    from lojastar.plans.marts import dim_customers

    rows = [("c1", "u", "1", "são paulo", "SP"), ("c2", "u", "1", "suzano", "SP")]
    stg = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, zip_code_prefix string, city string, state string")
    assert dim_customers(stg).first()["customer_city"] == "são paulo"
    assert dim_customers(stg, collation="UNICODE").first()["customer_city"] == "suzano"


def test_gate_blocks_marts_downstream_of_a_staging_error(spark, tmp_path, scratch):
    from tests.shop import CATEGORIES

    # Made-up duplicates: a seller listed twice and a category translated twice.
    folder = write_shop(
        spark,
        str(tmp_path),
        shop_sellers=[("s1", "01037", "sao paulo", "SP"), ("s1", "01037", "sp", "SP")],
        category_names=CATEGORIES + [("beleza", "beauty_again")],
    )
    report = {
        (r["model"], r["check_name"], r["column_name"]): r["status"]
        for r in jobs.quality_gate_job(spark, folder, out=scratch).collect()
    }
    assert report[("stg_sellers", "check_unique", "seller_id")] == "error"
    assert report[("stg_category_translation", "check_unique", "product_category_name")] == "error"
    published = released(spark, scratch)
    assert "dim_sellers" not in published
    assert "dim_products" not in published and "fct_order_items" not in published
    assert {"dim_dates", "dim_fx_rates", "fct_payments", "dim_geography"} <= published
