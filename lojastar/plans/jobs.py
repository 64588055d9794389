"""Runnable jobs: each takes a session and a folder of raw sources.

``job(spark, folder)`` returns a DataFrame.  Read-only jobs return a lazy
plan; jobs that load or publish write under a fresh folder in the cluster's
shared folder (``spark.checkpoint.dir``) unless given one, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.functions.temporal import ntz_literal
from lojastar.operators import quality as Q
from lojastar.operators import asof, scd2, staging
from lojastar.operators.releases import Releases
from lojastar.operators.staging import current_orders, type_orders
from lojastar.plans import dashboard, delivery_promise as promises, insights
from lojastar.plans import reports as R
from lojastar.plans import suite as S
from lojastar.plans.gate import SHUFFLED_STAGES, quality_gate, release_name, written_tables
from lojastar.plans.marts import Warehouse
from lojastar.plans.order_fact import replay_order_fact
from lojastar.plans.quarantine import FEEDS, Quarantine
from lojastar.session import materialize, run_folder, write_all
from lojastar.sources import fx, loads
from lojastar.sources.raw import Sources, read_source
from lojastar.streaming import fx_feed


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, Sources(spark, folder))


# ---------------------------------------------------------------- staging
def stg_orders(spark, folder):
    """Current state of every order, typed."""
    return _wh(spark, folder).stg_orders


def stg_order_items(spark, folder):
    """Order lines typed; exact repeats count once."""
    return _wh(spark, folder).stg_order_items


def stg_customers(spark, folder):
    """Customer accounts renamed."""
    return _wh(spark, folder).stg_customers


def stg_products(spark, folder):
    """Catalogue typed."""
    return _wh(spark, folder).stg_products


def stg_sellers(spark, folder):
    """Sellers renamed."""
    return _wh(spark, folder).stg_sellers


def stg_geolocation(spark, folder):
    """Zip points with exact coordinates."""
    return _wh(spark, folder).stg_geolocation


def stg_payments(spark, folder):
    """Payments typed; exact repeats count once."""
    return _wh(spark, folder).stg_payments


def stg_reviews(spark, folder):
    """Reviews typed."""
    return _wh(spark, folder).stg_reviews


def stg_category_translation(spark, folder):
    """Category translation renamed."""
    return _wh(spark, folder).stg_category_translation


def stg_fx_rates(spark, folder):
    """Loaded rate table typed."""
    return _wh(spark, folder).stg_fx_rates


# ---------------------------------------------------------------- models
def orders_enriched(spark, folder):
    """Orders with buyer and delivery measures."""
    return _wh(spark, folder).orders_enriched


def order_items_enriched(spark, folder):
    """Order lines with category, gross value and order date."""
    return _wh(spark, folder).order_items_enriched


def order_item_rollup(spark, folder):
    """Per order: line count, price and freight totals."""
    return _wh(spark, folder).order_item_rollup


def order_payment_rollup(spark, folder):
    """Per order: total paid and payment count."""
    return _wh(spark, folder).order_payment_rollup


def order_review_rollup(spark, folder):
    """Per order: highest review score."""
    return _wh(spark, folder).order_review_rollup


def rate_intervals(spark, folder):
    """Each rate with the date of the next one."""
    return _wh(spark, folder).rate_intervals


def asof_join(spark, folder):
    """Each calendar day with the latest rate on or before it."""
    return _wh(spark, folder).asof_rates


def dim_customers(spark, folder):
    """One row per person: surrogate key, number of order accounts, greatest state and city."""
    return _wh(spark, folder).dim_customers


def dim_products(spark, folder):
    """One row per product: surrogate key, English category with fallbacks, measures, photos."""
    return _wh(spark, folder).dim_products


def dim_sellers(spark, folder):
    """One row per seller: surrogate key, state, city and zip prefix."""
    return _wh(spark, folder).dim_sellers


def dim_geography(spark, folder):
    """One centroid per zip prefix, with its greatest state and city."""
    return _wh(spark, folder).dim_geography


def dim_dates(spark, folder):
    """The calendar dimension, 2016-01-01 to 2018-12-31."""
    return _wh(spark, folder).dim_dates


def dim_fx_rates(spark, folder):
    """The USD-to-BRL rate in force on every calendar day from the first rate."""
    return _wh(spark, folder).dim_fx_rates


def _publish(df: DataFrame, spark: SparkSession, label: str, out: str | None) -> DataFrame:
    path = out or f"{run_folder(spark, label)}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fct_orders(spark, folder, out: str | None = None):
    """Write the order fact, replaced whole, and return it."""
    return _publish(_wh(spark, folder).fct_orders, spark, "fct_orders", out)


def fct_order_items(spark, folder, out: str | None = None):
    """Write the order-item fact (full build) and return it."""
    return _publish(_wh(spark, folder).fct_order_items, spark, "fct_order_items", out)


def fct_payments(spark, folder):
    """One row per payment keyed by the hash of order and sequence number."""
    return _wh(spark, folder).fct_payments


def surrogate_key(spark, folder):
    """Per order: person id, its key and the key of (order, person)."""
    wh = _wh(spark, folder)
    return R.order_person_keys(wh.stg_orders, wh.stg_customers)


def currency_convert(spark, folder):
    """Each payment in USD at its order's purchase-day rate."""
    wh = _wh(spark, folder)
    return R.currency_convert(wh.stg_payments, wh.stg_orders, wh.dim_fx_rates)


# ---------------------------------------------------------------- reports
def total_orders(spark, folder):
    """Dashboard tile: the number of orders, every status included."""
    return R.total_orders(_wh(spark, folder).stg_orders)


def total_gmv(spark, folder):
    """Dashboard tile: the sum of all payments in whole reais."""
    return R.total_gmv(_wh(spark, folder).fct_orders)


def monthly_gmv(spark, folder):
    """Dashboard line: payments summed by purchase month."""
    return R.monthly_gmv(_wh(spark, folder).fct_orders)


def top_states(spark, folder):
    """Dashboard bars: the 12 customer states with the most orders."""
    return R.top_states(_wh(spark, folder).fct_orders)


def delivery_by_review_score(spark, folder):
    """Dashboard bars: mean delivery days for each review score."""
    return R.delivery_by_review_score(_wh(spark, folder).fct_orders)


def top_categories(spark, folder):
    """Dashboard bars: the 12 categories with the most item revenue."""
    return R.top_categories(_wh(spark, folder).fct_order_items)


def monthly_fx_average(spark, folder):
    """Dashboard line: mean daily rate per calendar month, filled days included."""
    return R.monthly_fx_average(_wh(spark, folder).dim_fx_rates)


def delivery_vs_estimate_by_state(spark, folder):
    """Per customer state: delivered orders, mean delivery days and days against the estimate."""
    return R.delivery_vs_estimate_by_state(_wh(spark, folder).fct_orders)


def review_delay_correlation(spark, folder):
    """Pearson correlation of review score and days against the estimate."""
    return R.review_delay_correlation(_wh(spark, folder).fct_orders)


def gmv_by_category_region(spark, folder):
    """Gross item value in BRL and USD per month, category and customer state."""
    wh = _wh(spark, folder)
    return R.gmv_by_category_region(wh.fct_order_items, wh.fct_orders)


def seller_on_time_rate(spark, folder):
    """Per seller: distinct delivered orders, those on time, and their share."""
    wh = _wh(spark, folder)
    return R.seller_on_time_rate(wh.fct_order_items, wh.fct_orders)


def seller_late_share_by_state(spark, folder):
    """Per seller state: delivered orders, late ones, their share and its rank."""
    wh = _wh(spark, folder)
    return R.seller_late_share_by_state(wh.stg_order_items, wh.stg_sellers, wh.stg_orders)


def category_monthly_growth(spark, folder):
    """Item revenue per category and month, with its change from month to month."""
    return R.category_monthly_growth(_wh(spark, folder).fct_order_items)


def repeat_customer_rate(spark, folder):
    """Share of persons with more than one order account."""
    return R.repeat_customer_rate(_wh(spark, folder).dim_customers)


def customer_cohort_retention(spark, folder):
    """Per month of first purchase, the persons who order again in each later month."""
    return R.customer_cohort_retention(_wh(spark, folder).orders_enriched)


def order_value_reconciliation(spark, folder):
    """Orders whose payments and lines do not add up, or that lack a part."""
    wh = _wh(spark, folder)
    return R.order_value_reconciliation(wh.stg_orders, wh.stg_order_items, wh.stg_payments)


def shipping_lane_performance(spark, folder):
    """Per lane between states: parcels, mean distance, freight and delivery days."""
    wh = _wh(spark, folder)
    return R.shipping_lane_performance(
        wh.stg_order_items, wh.stg_orders, wh.stg_customers, wh.stg_sellers, wh.dim_geography
    )


# ---------------------------------------------------------------- checks
def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.table(n) for n in Warehouse.STAGED + Warehouse.MARTS}


def _failures(spark, folder, checks) -> DataFrame:
    return Q.run_checks(_tables(_wh(spark, folder)), checks).select(
        "model", "column_name", "failures"
    )


def check_not_null(spark, folder):
    """NULL counts of the suite's 28 not-null checks."""
    return _failures(spark, folder, S.NOT_NULL_CHECKS)


def check_unique(spark, folder):
    """Repeated-value counts of the suite's 18 uniqueness checks."""
    return _failures(spark, folder, S.UNIQUE_CHECKS)


def check_accepted_values(spark, folder):
    """Distinct values outside the accepted lists of the suite's 3 checks."""
    return _failures(spark, folder, S.ACCEPTED_VALUES_CHECKS)


def check_relationships(spark, folder):
    """Order-fact rows whose customer key has no parent in the customer dimension."""
    return _failures(spark, folder, S.RELATIONSHIP_CHECKS)


def check_between(spark, folder):
    """Rows outside the inclusive bounds of the suite's 6 range checks."""
    return _failures(spark, folder, S.BETWEEN_CHECKS)


def check_in_set(spark, folder):
    """Rows NULL or outside the value set of the suite's 2 set checks."""
    return _failures(spark, folder, S.IN_SET_CHECKS)


def check_regex(spark, folder):
    """Order ids that are not exactly 32 lowercase hex characters."""
    return _failures(spark, folder, S.REGEX_CHECKS)


def check_unique_proportion(spark, folder):
    """Share of distinct person ids in the customer dimension, and whether it is 1."""
    (c,) = S.UNIQUE_PROPORTION_CHECKS
    p = Q.unique_proportion(c.column)
    return _wh(spark, folder).dim_customers.agg(p.alias("proportion")).select(
        F.lit(c.model).alias("model"),
        F.lit(c.column).alias("column_name"),
        "proportion",
        (F.col("proportion").isNull() | Q.within(F.col("proportion"), c.low, c.high)).alias(
            "passed"
        ),
    )


def check_row_count(spark, folder):
    """Row count of the order fact and whether it is at least one."""
    (c,) = S.ROW_COUNT_CHECKS
    # The fact has one row for each staged order, which needs no joins to count.
    return _wh(spark, folder).stg_orders.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(c.model).alias("model"),
        "row_count",
        Q.within(F.col("row_count"), c.low, c.high).alias("passed"),
    )


def check_mean_between(spark, folder):
    """Mean review score of orders and whether it lies in [3.5, 4.5]."""
    (c,) = S.MEAN_BETWEEN_CHECKS
    return _wh(spark, folder).fct_orders.agg(F.avg(c.column).alias("mean")).select(
        F.lit(c.model).alias("model"),
        F.lit(c.column).alias("column_name"),
        "mean",
        (F.col("mean").isNull() | Q.within(F.col("mean"), c.low, c.high)).alias("passed"),
    )


def check_delivered_has_date(spark, folder):
    """Orders marked delivered that have no delivery time."""
    return Q.delivered_without_date(_wh(spark, folder).stg_orders)


def check_severity(spark, folder):
    """Grade of the delivered-without-date check by its failure count."""
    failures = Q.delivered_without_date(_wh(spark, folder).stg_orders).agg(
        F.count(F.lit(1)).alias("failures")
    )
    return failures.select(
        "failures",
        Q.severity(F.col("failures"), S.DELIVERED_WARN_ABOVE, S.DELIVERED_ERROR_ABOVE).alias(
            "status"
        ),
    )


def quality_report(spark, folder):
    """All 63 checks graded, without publishing anything.

    One lazy plan: Spark reuses identical shuffles across the checks'
    branches, so a table shared by several checks is not rebuilt for each.
    """
    return Q.run_checks(_tables(_wh(spark, folder)), S.SUITE)


def graded_checks(spark, folder):
    """Checks with their own row condition and thresholds: rows looked at, failures, status."""
    return Q.graded_checks(_tables(_wh(spark, folder)), S.GRADED_CHECKS)


def quality_gate_job(spark, folder, out: str | None = None):
    """Check every mart before publishing it; write marts that pass and the report."""
    target = out or run_folder(spark, "quality_gate")
    report, _ = quality_gate(_wh(spark, folder), target)
    return report


# ---------------------------------------------------------------- whole runs
def mart_rebuild(spark, folder, out: str | None = None):
    """Rebuild and publish all nine marts; expose the staged inputs as views.

    The marts become one release under ``out``, which readers switch to at
    once, and temporary views next to the ten staged views, so SQL can query the
    warehouse by name.
    """
    releases = Releases(spark, out or run_folder(spark, "mart_rebuild"))
    # Staged tables behind a shuffle feed several marts: they are written once.
    tables = written_tables(_wh(spark, folder), releases)
    releases.finish(release_name(), [*Warehouse.MARTS, *SHUFFLED_STAGES])
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    counts = None
    for name in Warehouse.MARTS:
        n = tables[name].agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("row_count"))
        counts = n if counts is None else counts.unionByName(n)
    return counts


def dashboard_refresh(spark, folder, out: str | None = None):
    """Publish the marts behind the dashboard, then answer its cards from them.

    The answers are a table of their own: raw rows that change later change no
    card until the next refresh.
    """
    target = out or run_folder(spark, "dashboard")
    wh = _wh(spark, folder)
    marts = f"{target}/marts"
    Releases(spark, marts).publish(release_name(), {name: wh.table(name) for name in dashboard.CARD_MARTS})
    answers = dashboard.cards(dashboard.PublishedMarts(spark, marts))
    return materialize(answers.coalesce(1), f"{target}/cards")


def usd_restatement(spark, folder, out: str | None = None):
    """Apply all landed rates to orders already converted to USD; return the changed orders.

    Writes the order fact at the old rates, the updated rate table, the order
    fact at the new rates and the list of changes. The new fact takes its
    totals from the old one, so no raw table is read twice.
    """
    target = out or run_folder(spark, "usd_restatement")
    wh = _wh(spark, folder)
    old = materialize(wh.fct_orders, f"{target}/fct_orders_before")
    feed = f"{target}/rate_feed"
    fx_feed.seed_table(spark, feed, wh.src.usd_brl_rates)
    fx_feed.apply_answers(feed, wh.src.fx_responses)
    rates = materialize(fx_feed.read_rates(spark, feed), f"{target}/usd_brl_rates")
    new_rates = asof.dim_fx_rates(staging.stg_fx_rates(rates), wh.calendar_start, wh.calendar_end)
    _, changes = write_all(
        [
            lambda: materialize(R.restated_orders(old, new_rates), f"{target}/fct_orders"),
            lambda: materialize(R.usd_changes(old, new_rates), f"{target}/changes"),
        ]
    )
    return changes


# ---------------------------------------------------------------- loads
def reference_full_refresh(spark, folder, out: str | None = None):
    """Replace the seven reference raw tables from their sources."""
    target = out or run_folder(spark, "raw")
    return loads.full_refresh(spark, folder, target)


# A schedule of daily loads: a day, the same day again, then a later day.
DAILY_LOAD_DAYS = ("2017-11-24", "2017-11-24", "2018-10-31")


def daily_order_load(spark, folder, out: str | None = None, days=DAILY_LOAD_DAYS):
    """Load each day of ``days`` in order into empty raw tables; return raw orders."""
    target = out or run_folder(spark, "raw")
    return loads.replay_days(spark, folder, days, target)


def quarantine_load(spark, folder, out: str | None = None):
    """Let rows of the order feeds in that are fit for the warehouse; return why others were kept back."""
    src = Sources(spark, folder)
    store = Quarantine(spark, out or run_folder(spark, "quarantine"))
    store.load({table: getattr(src, feed.source) for table, feed in FEEDS.items()}, release_name())
    return store.report()


# A quarter-long backfill window, both ends inclusive.
BACKFILL_START = "2017-01-01"
BACKFILL_END = "2017-03-31"


def range_backfill(
    spark, folder, out: str | None = None, start=BACKFILL_START, end=BACKFILL_END
):
    """Backfill [start, end] into empty raw tables; return raw orders."""
    target = out or run_folder(spark, "raw")
    src = Sources(spark, folder)
    loads.load_range(src.shop_orders, src.order_lines, start, end, target)
    return loads.read_raw_orders(spark, target)


def fx_daily_load(spark, folder, out: str | None = None):
    """Write the rate table with every counting daily answer upserted; return it read back."""
    src = Sources(spark, folder)
    new = fx.latest_per_date(fx.parse_daily(src.fx_responses))
    return materialize(fx.upsert_rates(src.usd_brl_rates, new), out or run_folder(spark, "fx_rates"))


def fx_range_backfill(spark, folder, out: str | None = None):
    """Write the rate table with the rates of counting range answers upserted; return it read back."""
    src = Sources(spark, folder)
    new = fx.latest_per_date(fx.parse_range(src.fx_responses))
    return materialize(fx.upsert_rates(src.usd_brl_rates, new), out or run_folder(spark, "fx_rates"))


# ---------------------------------------------------------------- history
def snapshot_source(
    shop_orders: DataFrame, as_of: dt.datetime, since: dt.datetime | None = None
) -> DataFrame:
    """Per order, its latest extract before ``as_of`` (and, with ``since``, at
    or after ``since``): id, status, purchase time."""
    window = F.col("extracted_at") < ntz_literal(as_of)
    if since is not None:
        window = window & (F.col("extracted_at") >= ntz_literal(since))
    return type_orders(current_orders(shop_orders.where(window))).select(
        "order_id", "order_status", "purchased_at"
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """Midnight of the first day of each month from ``first`` to ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Monthly snapshot runs over the life of the shop's extracts.
SNAPSHOT_FIRST = dt.date(2016, 10, 1)
SNAPSHOT_LAST = dt.date(2019, 2, 1)


def order_status_snapshot(
    spark, folder, out: str | None = None, first=SNAPSHOT_FIRST, last=SNAPSHOT_LAST
):
    """Advance the order-status history once per month; return the final history.

    A run's source is, per order, the latest extract before its ``as_of``.
    Only orders with an extract since the previous run can differ from their
    open version -- every other order's latest extract is the one the open
    version already reflects -- and a key missing from the source stays open.
    So each run reads just the extracts of its own window, and the replay
    reads every extract once instead of once per run.  Each run writes the
    versions it opens to its own folder; the folders together are the history.
    """
    target = out or run_folder(spark, "order_status_snapshot")
    shop_orders = read_source(spark, folder, "shop_orders")
    versions, since, runs = None, None, []
    for as_of in month_starts(first, last):
        source = snapshot_source(shop_orders, as_of, since)
        opened = scd2.new_versions(versions, source, "order_id", ["order_status"], as_of)
        runs.append(f"{target}/as_of={as_of:%Y-%m-%d}")
        opened.write.mode("overwrite").parquet(runs[-1])
        versions = spark.read.schema(opened.schema).parquet(*runs)
        since = as_of
    return scd2.with_ends(versions, "order_id")


# Monthly runs while late extracts, reviews and rates still arrive.
ORDER_FACT_FIRST = dt.date(2018, 7, 1)
ORDER_FACT_LAST = dt.date(2019, 2, 1)


def incremental_order_fact(
    spark, folder, out: str | None = None, first=ORDER_FACT_FIRST, last=ORDER_FACT_LAST
):
    """Keep the order fact current over monthly runs; return which days each run changed."""
    target = out or run_folder(spark, "order_fact")
    return replay_order_fact(spark, folder, target, month_starts(first, last))


# Orders from this moment on get a promise, learnt from what was known by then.
PROMISES_FROM = dt.datetime(2018, 7, 1)


def delivery_promise(spark, folder, out: str | None = None, since=PROMISES_FROM):
    """Save the delivery times learnt before ``since``; promise a time for each order bought from then on."""
    wh = _wh(spark, folder)

    def ways(orders):
        return promises.order_ways(orders, wh.stg_customers, wh.stg_order_items, wh.stg_sellers)

    past = ways(promises.known_orders(wh.src.shop_orders, since))
    times = materialize(promises.learn(past).coalesce(1), out or run_folder(spark, "delivery_promise"))
    return promises.promise(times, ways(wh.stg_orders.where(F.col("purchased_at") >= ntz_literal(since))))


# ---------------------------------------------------------------- streams
def daily_feed_stream(spark, folder, out: str | None = None):
    """Stream the order extracts of ``folder`` into day-partitioned raw orders."""
    from lojastar.streaming import order_feed

    target = out or run_folder(spark, "daily_feed_stream")
    return order_feed.run_order_feed(
        spark,
        order_feed.source_glob(folder, "shop_orders"),
        f"{target}/orders",
        f"{target}/_checkpoint",
        f"{target}/order_days",
    )


def fx_feed_stream(spark, folder, out: str | None = None):
    """Stream the rate answers of ``folder`` into the rate table seeded from it."""
    from lojastar.streaming import order_feed

    target = out or run_folder(spark, "fx_feed_stream")
    return fx_feed.run_fx_feed(
        spark,
        order_feed.source_glob(folder, "fx_responses"),
        f"{target}/usd_brl_rates",
        f"{target}/_checkpoint",
        initial_rates=read_source(spark, folder, "usd_brl_rates"),
    )


# Two consecutive scheduled days replayed by the end-to-end job.
REFRESH_DAYS = ("2018-08-14", "2018-08-15")


def warehouse_refresh(spark, folder, out: str | None = None, days=REFRESH_DAYS):
    """Run the scheduled daily refresh for each of ``days`` on one warehouse
    folder; returns the graded check report of the last day."""
    from lojastar.plans.refresh import refresh_day

    target = out or run_folder(spark, "warehouse")
    report = None
    for day in days:
        report = refresh_day(spark, folder, target, day)
    return report


def warehouse_backfill(
    spark, folder, out: str | None = None, start=BACKFILL_START, end=BACKFILL_END
):
    """Backfill [start, end] through raw tables and marts; one row per day of what they hold."""
    from lojastar.plans.refresh import backfill

    return backfill(spark, folder, out or run_folder(spark, "warehouse"), start, end)


def payment_type_mix(spark, folder):
    """Monthly payment value per payment type and its share of the month."""
    wh = _wh(spark, folder)
    return R.payment_type_mix(wh.stg_payments, wh.stg_orders)


def review_response_hours(spark, folder):
    """Mean hours from review creation to answer, per review score."""
    return R.review_response_hours(_wh(spark, folder).stg_reviews)


def fulfilment_stage_hours(spark, folder):
    """Mean hours of approval, carrier hand-over and delivery per purchase month."""
    return R.fulfilment_stage_hours(_wh(spark, folder).stg_orders)


def seller_rating_at_purchase(spark, folder):
    """The rating that each seller had at the moment of each purchase."""
    wh = _wh(spark, folder)
    return insights.seller_rating_at_purchase(wh.stg_order_items, wh.stg_orders, wh.stg_reviews)


def order_backlog_daily(spark, folder):
    """Orders in each status at the end of every day, with those that entered and left it."""
    return insights.order_backlog_daily(read_source(spark, folder, "shop_orders"))


def products_bought_together(spark, folder):
    """Pairs of products bought in one order, and how much more often than chance."""
    return insights.products_bought_together(_wh(spark, folder).stg_order_items)


def customer_value_scores(spark, folder):
    """Scores of every person by recency, frequency and value of purchases."""
    wh = _wh(spark, folder)
    return insights.customer_value_scores(wh.orders_enriched, wh.order_payment_rollup)


def city_names(spark, folder):
    """One name for every spelling of a city in the customer, seller and geolocation tables."""
    wh = _wh(spark, folder)
    staged = [wh.stg_customers, wh.stg_sellers, wh.stg_geolocation]
    customers, sellers, points = (table.select("state", "city") for table in staged)
    return insights.city_names(customers.union(sellers).union(points))
