"""Dashboard and analysis reports over the marts.

Each report is a function from mart DataFrames to a small result.  Every
aggregate is a grouped (or global) aggregate that Spark combines map-side,
so a hot group costs one partial row per partition in the shuffle.  Means
that must round exactly are computed from whole-number sums with
``round_ratio`` instead of rounding a floating-point average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.keys import surrogate_key
from lojastar.functions.numeric import convert_currency, round_ratio, to_whole
from lojastar.functions.temporal import SECONDS_PER_DAY, days_between, month_start, seconds_between

TOP_N = 12
EARTH_RADIUS_KM = 6371.0


def _seconds_of(days: str) -> Column:
    """Whole seconds behind a day count that was computed as seconds / 86400."""
    return F.round(F.col(days) * F.lit(float(SECONDS_PER_DAY))).cast("bigint")


def total_orders(fct_orders: DataFrame) -> DataFrame:
    """Number of orders, every status included."""
    return fct_orders.agg(F.count(F.lit(1)).alias("orders"))


def total_gmv(fct_orders: DataFrame) -> DataFrame:
    """Sum of all payments in whole reais, rounded half away from zero."""
    return fct_orders.agg(
        F.round(F.sum("total_payment_value"), 0).cast("decimal(22,0)").alias("gmv")
    )


def monthly_gmv(fct_orders: DataFrame) -> DataFrame:
    """Payments summed by purchase month, two places."""
    return (
        fct_orders.groupBy(month_start("order_date").alias("month"))
        .agg(F.round(F.sum("total_payment_value"), 2).cast("decimal(22,2)").alias("gmv"))
        .orderBy(F.asc_nulls_last("month"))
    )


def top_states(fct_orders: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customer states with the most orders; ties by state name."""
    return (
        fct_orders.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("customer_state"))
        .limit(n)
    )


def delivery_by_review_score(fct_orders: DataFrame) -> DataFrame:
    """Mean delivery days per review score, one place, from exact second sums."""
    return (
        fct_orders.where(
            F.col("review_score").isNotNull() & F.col("delivery_days").isNotNull()
        )
        .groupBy("review_score")
        .agg(
            F.sum(_seconds_of("delivery_days")).alias("s"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "review_score",
            round_ratio("s", F.col("n") * F.lit(SECONDS_PER_DAY), 1)
            .cast("decimal(10,1)")
            .alias("avg_delivery_days"),
        )
        .orderBy("review_score")
    )


def top_categories(fct_order_items: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` categories with the most item revenue (price plus freight)."""
    return (
        fct_order_items.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.round(F.sum("gross_item_value"), 2).cast("decimal(22,2)").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_category"))
        .limit(n)
    )


def monthly_fx_average(dim_fx_rates: DataFrame) -> DataFrame:
    """Exact mean daily rate per calendar month, filled days included, four places."""
    return (
        dim_fx_rates.groupBy(month_start("date_day").alias("month"))
        .agg(
            F.sum(to_whole("brl_per_usd", 6)).alias("micros"),
            F.count("brl_per_usd").alias("n"),
        )
        .select(
            "month",
            round_ratio("micros", F.col("n") * F.lit(10**6), 4)
            .cast("decimal(12,4)")
            .alias("brl_per_usd"),
        )
        .orderBy("month")
    )


def delivery_vs_estimate_by_state(fct_orders: DataFrame) -> DataFrame:
    """Per state: orders with a known delivery time, mean delivery days and
    mean days against the estimate (positive is late)."""
    est = _seconds_of("delivery_vs_estimate_days")
    return (
        fct_orders.where(
            F.col("customer_state").isNotNull() & F.col("delivery_days").isNotNull()
        )
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum(_seconds_of("delivery_days")).alias("s"),
            F.sum(est).alias("e"),
            F.count(est).alias("ne"),
        )
        .select(
            "customer_state",
            "delivered_orders",
            (F.col("s") / F.col("delivered_orders") / F.lit(float(SECONDS_PER_DAY))).alias(
                "avg_delivery_days"
            ),
            F.try_divide(F.col("e"), F.col("ne") * F.lit(float(SECONDS_PER_DAY))).alias(
                "avg_delivery_vs_estimate_days"
            ),
        )
    )


def review_delay_correlation(fct_orders: DataFrame) -> DataFrame:
    """Pearson correlation of review score and days against the estimate.

    NULL when fewer than two complete pairs or either side has no variance;
    never an error.
    """
    x = F.col("review_score").cast("double")
    y = F.col("delivery_vs_estimate_days")
    return (
        fct_orders.where(x.isNotNull() & y.isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_samp(x, y).alias("cov"),
            F.stddev_samp(x).alias("sx"),
            F.stddev_samp(y).alias("sy"),
        )
        .select(
            "n",
            F.when(
                (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")),
            ).alias("r"),
        )
    )


def gmv_by_category_region(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Gross item value in BRL and USD per month, category and customer state.

    Each line converts at its order's rate and is rounded on its own; lines
    without an order drop out; a NULL state forms its own group.
    """
    orders = fct_orders.select("order_id", "customer_state", "brl_per_usd")
    return (
        fct_order_items.select("order_id", "order_date", "product_category", "gross_item_value")
        .join(orders, "order_id", "inner")
        .groupBy(
            month_start("order_date").alias("month"),
            "product_category",
            "customer_state",
        )
        .agg(
            F.sum("gross_item_value").cast("decimal(22,2)").alias("gross_value_brl"),
            F.sum(convert_currency("gross_item_value", "brl_per_usd"))
            .cast("decimal(22,2)")
            .alias("gross_value_usd"),
        )
    )


def seller_on_time_rate(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per seller: distinct delivered orders, those on time, and their share."""
    pairs = fct_order_items.select("seller_id", "order_id").distinct()
    flag = F.col("delivered_on_time")
    return (
        pairs.join(fct_orders.select("order_id", "delivered_on_time"), "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count(flag).alias("delivered_orders"),
            F.count_if(flag).alias("on_time_orders"),
        )
        .select(
            "seller_id",
            "delivered_orders",
            "on_time_orders",
            F.try_divide(
                F.col("on_time_orders").cast("double"), F.col("delivered_orders").cast("double")
            ).alias("on_time_rate"),
        )
    )


def seller_late_share_by_state(
    stg_order_items: DataFrame, stg_sellers: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Per seller state, the share of delivered orders that arrived after the estimate.

    An order counts once in each state that sells one of its lines. Rank 1 has
    the greatest share; equal shares have equal ranks.
    """
    delivered = stg_orders.where("delivered_to_customer_at IS NOT NULL").select(
        "order_id",
        F.coalesce(F.expr("delivered_to_customer_at > estimated_delivery_at"), F.lit(False)).alias("late"),
    )
    states = stg_sellers.select("seller_id", F.col("state").alias("seller_state"))
    pairs = stg_order_items.select("seller_id", "order_id").distinct().join(states, "seller_id")
    counts = (
        pairs.select("seller_state", "order_id")
        .distinct()
        .join(delivered, "order_id")
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )
    # One row for each state, so a single window over all of them is small.
    return counts.withColumn("late_rank", F.rank().over(Window.orderBy(F.desc("late_share"))))


def category_monthly_growth(fct_order_items: DataFrame) -> DataFrame:
    """Revenue per category and month, its change and growth against the month before.

    Each category has every month from its first one with lines to the latest
    month of all; months without lines have revenue 0.
    """
    month = F.trunc("order_date", "month").alias("month")
    sold = (
        fct_order_items.where("order_date IS NOT NULL")
        .groupBy("product_category", month)
        .agg(F.sum("gross_item_value").cast("decimal(22,2)").alias("revenue"))
    )
    spans = sold.groupBy("product_category").agg(F.min("month").alias("first"))
    last = sold.agg(F.max("month").alias("last"))  # one row
    months = spans.join(F.broadcast(last)).select(
        "product_category", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    before = F.lag("revenue").over(Window.partitionBy("product_category").orderBy("month"))
    return (
        months.join(sold, ["product_category", "month"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)"))
        .withColumn("_before", before)
        .select(
            "product_category",
            "month",
            "revenue",
            (F.col("revenue") - F.col("_before")).cast("decimal(22,2)").alias("revenue_change"),
            F.try_divide(
                (F.col("revenue") - F.col("_before")).cast("double"), F.col("_before").cast("double")
            ).alias("growth_rate"),
        )
    )


def repeat_customer_rate(dim_customers: DataFrame) -> DataFrame:
    """Share of persons with more than one order account."""
    return dim_customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_account_count") > 1).alias("repeat_customers"),
    ).select(
        "customers",
        "repeat_customers",
        F.try_divide(
            F.col("repeat_customers").cast("double"), F.col("customers").cast("double")
        ).alias("repeat_rate"),
    )


def currency_convert(
    stg_payments: DataFrame, stg_orders: DataFrame, dim_fx_rates: DataFrame
) -> DataFrame:
    """Each payment in USD at the rate of its order's purchase date."""
    orders = stg_orders.select("order_id", F.to_date("purchased_at").alias("date_day"))
    return (
        stg_payments.join(orders, "order_id", "left")
        .join(F.broadcast(dim_fx_rates), "date_day", "left")
        .select(
            "order_id",
            "payment_sequential",
            "payment_value",
            "brl_per_usd",
            convert_currency("payment_value", "brl_per_usd")
            .cast("decimal(22,2)")
            .alias("payment_value_usd"),
        )
    )


def order_person_keys(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per order: the buyer's person id, its key and the key of (order, person)."""
    return (
        stg_orders.select("order_id", "customer_id")
        .join(stg_customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            surrogate_key("customer_unique_id").alias("customer_key"),
            surrogate_key("order_id", "customer_unique_id").alias("order_person_key"),
        )
    )


def payment_type_mix(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, their exact total and the
    share of the month's payment value (NULL when the month's total is 0).

    Payments whose order is absent have no purchase month and drop out.  The
    month totals come from a window over the aggregated rows, which hold one
    row per month and type.
    """
    months = stg_orders.select("order_id", month_start(F.to_date("purchased_at")).alias("month"))
    per_type = (
        stg_payments.join(months, "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").cast("decimal(22,2)").alias("payment_value"),
        )
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("month"))
    return per_type.select(
        "month",
        "payment_type",
        "payments",
        "payment_value",
        F.try_divide(F.col("payment_value").cast("double"), month_total.cast("double")).alias(
            "value_share"
        ),
    )


def review_response_hours(stg_reviews: DataFrame) -> DataFrame:
    """Per review score: answered reviews and the mean hours from creation to answer."""
    secs = seconds_between("review_created_at", "review_answered_at")
    return (
        stg_reviews.where(
            F.col("review_created_at").isNotNull() & F.col("review_answered_at").isNotNull()
        )
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("answered_reviews"), F.sum(secs).alias("s"))
        .select(
            "review_score",
            "answered_reviews",
            (F.col("s") / F.col("answered_reviews") / F.lit(3600.0)).alias("avg_response_hours"),
        )
    )


def fulfilment_stage_hours(stg_orders: DataFrame) -> DataFrame:
    """Per purchase month: mean hours of each fulfilment stage.

    Stages are purchase to approval, approval to hand-over to the carrier and
    carrier to customer; each mean is over the orders where both of its times
    are known (a NULL when none), with the count of those orders.
    """
    stages = (
        ("approval", "purchased_at", "approved_at"),
        ("carrier", "approved_at", "delivered_to_carrier_at"),
        ("delivery", "delivered_to_carrier_at", "delivered_to_customer_at"),
    )
    aggs = []
    for name, start, end in stages:
        secs = seconds_between(start, end)
        aggs += [F.count(secs).alias(f"{name}_orders"), F.sum(secs).alias(f"_{name}_s")]
    out = stg_orders.groupBy(month_start(F.to_date("purchased_at")).alias("month")).agg(*aggs)
    cols = ["month"]
    for name, _, _ in stages:
        cols += [
            f"{name}_orders",
            F.try_divide(F.col(f"_{name}_s"), F.col(f"{name}_orders") * F.lit(3600.0)).alias(
                f"avg_{name}_hours"
            ),
        ]
    return out.select(*cols)


def customer_cohort_retention(orders_enriched: DataFrame) -> DataFrame:
    """Per month of first purchase, the persons who order again in each later month.

    A person's accounts count together. Each person is first reduced to the
    set of months with an order, so a person with very many orders costs one
    partial set per partition.
    """
    month = month_start(F.to_date("purchased_at"))
    persons = (
        orders_enriched.where("customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id")
        .agg(F.collect_set(month).alias("months"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", since.alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every person is active in the first month of the cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).withColumn(
        "retention_rate", F.col("active_customers") / F.col("cohort_customers")
    )


def order_value_reconciliation(
    stg_orders: DataFrame, stg_order_items: DataFrame, stg_payments: DataFrame
) -> DataFrame:
    """Orders whose payments and lines do not add up, or that lack a part.

    The three tables are stacked and summed per order in one aggregate instead
    of two full outer joins.
    """
    parts = (
        stg_orders.select("order_id", F.lit(True).alias("in_orders"), "order_status")
        .unionByName(
            stg_order_items.select("order_id", (F.col("price") + F.col("freight_value")).alias("item")),
            allowMissingColumns=True,
        )
        .unionByName(
            stg_payments.select("order_id", F.col("payment_value").alias("payment")),
            allowMissingColumns=True,
        )
    )
    none = F.lit(0).cast("decimal(22,2)")
    return (
        parts.groupBy("order_id")
        .agg(
            F.coalesce(F.max("in_orders"), F.lit(False)).alias("in_orders"),
            F.max("order_status").alias("order_status"),
            F.sum("item").cast("decimal(22,2)").alias("items_value"),
            F.sum("payment").cast("decimal(22,2)").alias("payments_value"),
        )
        .withColumn(
            "difference",
            (F.coalesce("payments_value", none) - F.coalesce("items_value", none)).cast("decimal(22,2)"),
        )
        .where("NOT in_orders OR items_value IS NULL OR payments_value IS NULL OR difference <> 0")
    )


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula).

    NULL if a coordinate is.
    """
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.radians(F.col(lng_b) - F.col(lng_a))
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_KM)


def _located(places: DataFrame, dim_geography: DataFrame, side: str) -> DataFrame:
    """Sellers or customers with their state and the centroid of their zip prefix.

    Prefixes that lost their leading zeros get them back.
    """
    zip_code = F.col("zip_code_prefix")
    centroids = dim_geography.select(
        F.col("zip_code_prefix").alias("_zip"),
        F.col("latitude").alias(f"{side}_lat"),
        F.col("longitude").alias(f"{side}_lng"),
    )
    return (
        places.select(
            f"{side}_id",
            F.col("state").alias(f"{side}_state"),
            F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(zip_code).alias("_zip"),
        )
        .join(centroids, "_zip", "left")
        .drop("_zip")
    )


def shipping_lane_performance(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Per lane from seller state to customer state: parcels, mean distance, freight and delivery days.

    A parcel is what one seller ships for one order. Parcels without both
    centroids or without a delivery time are left out of that mean only.
    """
    parcels = stg_order_items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    orders = stg_orders.select(
        "order_id", "customer_id", days_between("purchased_at", "delivered_to_customer_at").alias("days")
    )
    return (
        parcels.join(orders, "order_id")
        .join(_located(stg_customers, dim_geography, "customer"), "customer_id")
        .join(_located(stg_sellers, dim_geography, "seller"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("parcels"),
            F.avg(distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias(
                "avg_distance_km"
            ),
            (F.sum("freight").cast("double") / F.count("freight")).alias("avg_freight_value"),
            F.avg("days").alias("avg_delivery_days"),
        )
    )


def restated_orders(fct_orders: DataFrame, dim_fx_rates: DataFrame) -> DataFrame:
    """The order fact with its USD values at the rates of another rate table."""
    rates = dim_fx_rates.select(F.col("date_day").alias("order_date"), "brl_per_usd")
    usd = convert_currency("total_payment_value", "brl_per_usd").cast("decimal(22,2)")
    # One rate per calendar day, whatever the number of orders.
    return (
        fct_orders.drop("brl_per_usd")
        .join(F.broadcast(rates), "order_date", "left")
        .withColumn("total_payment_value_usd", usd)
        .select(fct_orders.columns)
    )


def usd_changes(fct_orders: DataFrame, dim_fx_rates: DataFrame) -> DataFrame:
    """Orders whose rate differs in another rate table, with old and new rate and USD value."""
    old = fct_orders.withColumns(
        {"old_brl_per_usd": F.col("brl_per_usd"), "old_value_usd": F.col("total_payment_value_usd")}
    )
    return (
        restated_orders(old, dim_fx_rates)
        .where(~F.col("old_brl_per_usd").eqNullSafe(F.col("brl_per_usd")))
        .select(
            "order_id",
            "order_date",
            "total_payment_value",
            "old_brl_per_usd",
            F.col("brl_per_usd").alias("new_brl_per_usd"),
            "old_value_usd",
            F.col("total_payment_value_usd").alias("new_value_usd"),
        )
    )
