"""Intermediate models, dimensions and facts of the star schema.

Functions take staged DataFrames and return a DataFrame; ``Warehouse`` wires
them to one folder of raw sources so each mart is one logical plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.functions.keys import surrogate_key
from lojastar.functions.numeric import convert_currency
from lojastar.functions.temporal import days_between
from lojastar.operators import asof, rollups, staging
from lojastar.sources.raw import Sources

UNKNOWN_CATEGORY = "unknown"


def product_category(english: str, source: str) -> F.Column:
    """English category name, else the source name, else 'unknown'."""
    return F.coalesce(F.col(english), F.col(source), F.lit(UNKNOWN_CATEGORY))


def orders_enriched(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders with the buyer's person, state and city and three delivery measures."""
    delivered = F.col("delivered_to_customer_at")
    estimate = F.col("estimated_delivery_at")
    customers = stg_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("state").alias("customer_state"),
        F.col("city").alias("customer_city"),
    )
    return stg_orders.join(customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "order_status",
        "purchased_at",
        "approved_at",
        "delivered_to_customer_at",
        "estimated_delivery_at",
        days_between("purchased_at", delivered).alias("delivery_days"),
        days_between(estimate, delivered).alias("delivery_vs_estimate_days"),
        F.when(delivered.isNull(), F.lit(None).cast("boolean"))
        .when(delivered <= estimate, F.lit(True))
        .otherwise(F.lit(False))
        .alias("delivered_on_time"),
    )


def order_items_enriched(
    stg_items: DataFrame,
    stg_products: DataFrame,
    stg_translations: DataFrame,
    stg_orders: DataFrame,
) -> DataFrame:
    """Order lines with product category, gross value, purchase time and order date.

    The joins carry no hints: Spark picks broadcast or sort-merge from the sizes
    it measures, and adaptive execution corrects it at run time.
    """
    orders = stg_orders.select("order_id", "purchased_at")
    products = stg_products.select("product_id", "product_category_name")
    translations = stg_translations.select("product_category_name", "category_name_english")
    return (
        stg_items.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(translations, "product_category_name", "left")
        .select(
            "order_id",
            "order_item_number",
            "product_id",
            "seller_id",
            product_category("category_name_english", "product_category_name").alias(
                "product_category"
            ),
            "price",
            "freight_value",
            (F.col("price") + F.col("freight_value")).alias("gross_item_value"),
            "purchased_at",
            F.to_date("purchased_at").alias("order_date"),
        )
    )


def greatest_text(col: str, collation: str | None = None) -> F.Column:
    """The greatest value of a text column: by code point, or by ``collation``
    (a Spark collation name such as ``UNICODE``) when one is given."""
    if collation is None:
        return F.max(col)
    return F.max(F.collate(F.col(col), collation)).cast("string")


def dim_customers(stg_customers: DataFrame, collation: str | None = None) -> DataFrame:
    """One row per person: key, number of accounts, greatest state and city.

    State and city are each the greatest value, taken independently, so the
    pair may appear in no input row.
    """
    return stg_customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("order_account_count"),
        greatest_text("state", collation).alias("customer_state"),
        greatest_text("city", collation).alias("customer_city"),
    ).select(
        "customer_unique_id",
        surrogate_key("customer_unique_id").alias("customer_key"),
        "order_account_count",
        "customer_state",
        "customer_city",
    )


def dim_products(stg_products: DataFrame, stg_translations: DataFrame) -> DataFrame:
    """One row per product: key, English category with fallbacks, measures."""
    translations = stg_translations.select("product_category_name", "category_name_english")
    return stg_products.join(
        translations, "product_category_name", "left"
    ).select(
        "product_id",
        surrogate_key("product_id").alias("product_key"),
        product_category("category_name_english", "product_category_name").alias(
            "product_category"
        ),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """One row per seller: key, state, city and zip prefix."""
    return stg_sellers.select(
        "seller_id",
        surrogate_key("seller_id").alias("seller_key"),
        F.col("state").alias("seller_state"),
        F.col("city").alias("seller_city"),
        "zip_code_prefix",
    )


def dim_geography(stg_geolocation: DataFrame, collation: str | None = None) -> DataFrame:
    """One centroid per zip prefix, repeated points weighted; greatest state and city.

    The means are exact decimal means of all points, converted to double.  The
    grouped aggregate combines map-side, so a dense prefix never lands whole
    in one task.
    """
    return stg_geolocation.groupBy("zip_code_prefix").agg(
        greatest_text("state", collation).alias("state"),
        greatest_text("city", collation).alias("city"),
        F.avg("latitude").cast("double").alias("latitude"),
        F.avg("longitude").cast("double").alias("longitude"),
    )


def fct_orders(
    enriched: DataFrame,
    item_rollup: DataFrame,
    payment_rollup: DataFrame,
    review_rollup: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """One row per order with buyer key, delivery measures, totals and USD value.

    The rollups are one row per order, so the joins keep the order grain.  The
    daily rate table has at most one row per calendar day -- bounded by the
    calendar, not by the data -- and is broadcast.
    """
    rates = F.broadcast(fx_rates.select(F.col("date_day").alias("order_date"), "brl_per_usd"))
    return (
        enriched.withColumn("order_date", F.to_date("purchased_at"))
        .join(item_rollup, "order_id", "left")
        .join(payment_rollup.select("order_id", "total_payment_value"), "order_id", "left")
        .join(review_rollup, "order_id", "left")
        .join(rates, "order_date", "left")
        .select(
            "order_id",
            surrogate_key("customer_unique_id").alias("customer_key"),
            "order_status",
            "purchased_at",
            "order_date",
            "customer_state",
            "delivery_days",
            "delivery_vs_estimate_days",
            "delivered_on_time",
            F.coalesce(F.col("item_count"), F.lit(0).cast("bigint")).alias("item_count"),
            "items_price",
            "freight_value",
            "total_payment_value",
            "brl_per_usd",
            convert_currency("total_payment_value", "brl_per_usd")
            .cast("decimal(22,2)")
            .alias("total_payment_value_usd"),
            "review_score",
        )
    )


def fct_order_items(items_enriched: DataFrame) -> DataFrame:
    """One row per order line keyed by the hash of (order, line number)."""
    return items_enriched.select(
        surrogate_key("order_id", "order_item_number").alias("order_item_id"),
        "order_id",
        "order_item_number",
        "product_id",
        "seller_id",
        "product_category",
        "price",
        "freight_value",
        "gross_item_value",
        "order_date",
    )


def fct_payments(stg_payments: DataFrame) -> DataFrame:
    """One row per payment keyed by the hash of (order, sequence number)."""
    return stg_payments.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_id"),
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


class Warehouse:
    """Staged views and marts of one folder of raw sources, built lazily.

    ``sources`` is a folder of source tables, or any object that offers the
    source tables as attributes (``Sources``, or a warehouse's raw layer).

    Each attribute is a lazy DataFrame; nothing runs until an action.  The
    calendar bounds are [calendar_start, calendar_end).
    """

    STAGED = (
        "stg_orders",
        "stg_order_items",
        "stg_customers",
        "stg_products",
        "stg_sellers",
        "stg_geolocation",
        "stg_payments",
        "stg_reviews",
        "stg_category_translation",
        "stg_fx_rates",
    )
    MARTS = (
        "dim_customers",
        "dim_products",
        "dim_sellers",
        "dim_geography",
        "dim_dates",
        "dim_fx_rates",
        "fct_orders",
        "fct_order_items",
        "fct_payments",
    )

    def __init__(
        self,
        spark: SparkSession,
        sources,
        calendar_start: dt.date = asof.CALENDAR_START,
        calendar_end: dt.date = asof.CALENDAR_END,
    ):
        self.spark = spark
        self.src = Sources(spark, sources) if isinstance(sources, str) else sources
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    # -- staging ---------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.src.shop_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.src.order_lines)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.src.shop_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.src.shop_products)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.src.shop_sellers)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.src.geo_points)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.src.order_payments)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.src.order_reviews)

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.src.category_names)

    @cached_property
    def stg_fx_rates(self) -> DataFrame:
        return staging.stg_fx_rates(self.src.usd_brl_rates)

    # -- intermediate ----------------------------------------------------
    @cached_property
    def orders_enriched(self) -> DataFrame:
        return orders_enriched(self.stg_orders, self.stg_customers)

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return order_items_enriched(
            self.stg_order_items,
            self.stg_products,
            self.stg_category_translation,
            self.stg_orders,
        )

    @cached_property
    def order_item_rollup(self) -> DataFrame:
        return rollups.order_item_rollup(self.stg_order_items)

    @cached_property
    def order_payment_rollup(self) -> DataFrame:
        return rollups.order_payment_rollup(self.stg_payments)

    @cached_property
    def order_review_rollup(self) -> DataFrame:
        return rollups.order_review_rollup(self.stg_reviews)

    @cached_property
    def rate_intervals(self) -> DataFrame:
        return asof.rate_intervals(self.stg_fx_rates)

    @cached_property
    def asof_rates(self) -> DataFrame:
        return asof.asof_rates(self.stg_fx_rates, self.calendar_start, self.calendar_end)

    # -- marts -----------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers(self.stg_sellers)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dim_geography(self.stg_geolocation)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return asof.dim_dates(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_fx_rates(self) -> DataFrame:
        return asof.dim_fx_rates(self.stg_fx_rates, self.calendar_start, self.calendar_end)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return fct_orders(
            self.orders_enriched,
            self.order_item_rollup,
            self.order_payment_rollup,
            self.order_review_rollup,
            self.dim_fx_rates,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return fct_order_items(self.order_items_enriched)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return fct_payments(self.stg_payments)

    def table(self, name: str) -> DataFrame:
        """A staged view or mart by name."""
        if name not in self.STAGED + self.MARTS:
            raise KeyError(name)
        return getattr(self, name)
