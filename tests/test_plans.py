"""Physical plans: no Python in batch plans, no Cartesian or nested-loop joins,
and scans that read only the columns a query needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from lojastar.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_QUERIES = [
    "stg_orders",
    "order_items_enriched",
    "orders_enriched",
    "asof_join",
    "dim_fx_rates",
    "dim_customers",
    "dim_geography",
    "currency_convert",
    "monthly_gmv",
    "top_states",
    "gmv_by_category_region",
    "seller_on_time_rate",
    "review_delay_correlation",
    "quality_report",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_stays_in_the_jvm_without_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_fact_scans_skip_review_text(spark, sf0001):
    plan = _plan(jobs.total_gmv(spark, sf0001))
    # Reviews are pruned to the columns the fact needs.
    assert "review_comment_message" not in plan
    assert "review_comment_title" not in plan


def test_report_scans_prune_columns(spark, sf0001):
    plan = _plan(jobs.top_categories(spark, sf0001))
    assert "product_weight_g" not in plan
    assert "order_approved_at" not in plan


def test_snapshot_window_reaches_the_scan(spark, sf0001):
    import datetime as dt

    from lojastar.sources.raw import read_source

    src = jobs.snapshot_source(
        read_source(spark, sf0001, "shop_orders"), dt.datetime(2017, 2, 1), dt.datetime(2017, 1, 1)
    )
    plan = _plan(src)
    assert "PushedFilters: [IsNotNull(extracted_at), LessThan(extracted_at" in plan
    assert "GreaterThanOrEqual(extracted_at" in plan


def test_building_queries_starts_no_job(spark, sf0001):
    from lojastar.plans import marts

    wh = marts.Warehouse(spark, sf0001)
    # Opening a Parquet table reads its schema, so the tables are opened first.
    tables = wh.stg_order_items, wh.stg_products, wh.stg_category_translation, wh.stg_orders
    tracker, group = spark.sparkContext.statusTracker(), "plans-only"
    spark.sparkContext.setJobGroup(group, "building lazy plans")
    try:
        marts.order_items_enriched(*tables)
        marts.dim_products(tables[1], tables[2])
        assert len(tracker.getJobIdsForGroup(group)) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_counting_orders_reads_no_delivery_times(spark, sf0001):
    plan = _plan(jobs.total_orders(spark, sf0001))
    assert "ReadSchema" in plan and "order_delivered_customer_date" not in plan


def test_line_and_payment_rollups_read_only_what_they_sum(spark, sf0001):
    lines = _plan(jobs.order_item_rollup(spark, sf0001))
    assert "price" in lines and not any(c in lines for c in ("seller_id", "product_id", "shipping_limit_date"))
    payments = _plan(jobs.order_payment_rollup(spark, sf0001))
    assert "payment_value" in payments and "payment_installments" not in payments


def test_day_filter_reaches_the_scan(spark, sf0001):
    from lojastar.sources.loads import day_orders
    from lojastar.sources.raw import read_source

    plan = _plan(day_orders(read_source(spark, sf0001, "shop_orders"), "2018-01-05"))
    assert "StringStartsWith(order_purchase_timestamp,2018-01-05)" in plan
