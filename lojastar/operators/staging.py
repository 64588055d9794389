"""Staging: type and rename the raw text feeds, one function per feed.

Casts are strict: non-empty text that does not parse as the column's type
fails the job rather than becoming NULL, whatever the session's ANSI setting.  Only the columns documented as such turn
'' into NULL first.  Nothing here filters rows, except that exact repeats of a
keyed row count once where the feed promises that rows equal on the key are
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.functions.casts import text_caster
from lojastar.functions.temporal import to_text_time

MONEY = "decimal(12,2)"
MEASURE = "decimal(18,4)"
COORDINATE = "decimal(23,20)"
RATE = "decimal(12,6)"

_ORDER_TEXT = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _blank_to_null(col: str) -> Column:
    return F.nullif(F.col(col), F.lit(""))


def current_orders(shop_orders: DataFrame, stamped: bool = False) -> DataFrame:
    """Latest extract of each order_id, as text; with ``extracted_at`` if ``stamped``.

    Extracts equal in (order_id, extracted_at) are copies, so the latest one is
    unique up to copies.  ``max_by`` is a partial aggregate: every partition
    keeps only its latest extract per order before the shuffle, so an order
    with very many extracts never lands whole in one task.  Each column has its
    own aggregate, so columns that nobody reads are not scanned.
    """
    return shop_orders.groupBy("order_id").agg(
        *[F.max_by(c, "extracted_at").alias(c) for c in _ORDER_TEXT[1:]],
        *([F.max("extracted_at").alias("extracted_at")] if stamped else []),
    )


def type_orders(orders_text: DataFrame) -> DataFrame:
    """Type order text columns: five zone-less timestamps, '' as NULL."""
    cast = text_caster(orders_text)
    return orders_text.select(
        "order_id",
        "customer_id",
        "order_status",
        to_text_time("order_purchase_timestamp", cast).alias("purchased_at"),
        to_text_time("order_approved_at", cast).alias("approved_at"),
        to_text_time("order_delivered_carrier_date", cast).alias("delivered_to_carrier_at"),
        to_text_time("order_delivered_customer_date", cast).alias("delivered_to_customer_at"),
        to_text_time("order_estimated_delivery_date", cast).alias("estimated_delivery_at"),
    )


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    """One typed row per order: its current extract."""
    return type_orders(current_orders(shop_orders))


def stg_order_items(order_lines: DataFrame) -> DataFrame:
    """One typed row per (order_id, line number).

    Rows equal in (order_id, order_item_id) are exact copies, of which one is
    kept.  Told apart by the key alone, columns that nobody reads are not scanned.
    """
    cast = text_caster(order_lines)
    typed = order_lines.select(
        "order_id",
        "order_item_id",
        cast(F.col("order_item_id"), "int").alias("order_item_number"),
        "product_id",
        "seller_id",
        to_text_time("shipping_limit_date", cast).alias("shipping_limit_at"),
        cast(F.col("price"), MONEY).alias("price"),
        cast(F.col("freight_value"), MONEY).alias("freight_value"),
    )
    return typed.dropDuplicates(["order_id", "order_item_id"]).drop("order_item_id")


def stg_customers(shop_customers: DataFrame) -> DataFrame:
    """Customer accounts renamed, values unchanged."""
    return shop_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )


def stg_products(shop_products: DataFrame) -> DataFrame:
    """Catalogue typed: photo count int, four measures decimal(18,4); '' as NULL."""
    cast = text_caster(shop_products)
    return shop_products.select(
        "product_id",
        "product_category_name",
        cast(_blank_to_null("product_photos_qty"), "int").alias("product_photos_qty"),
        *[
            cast(_blank_to_null(c), MEASURE).alias(c)
            for c in (
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            )
        ],
    )


def stg_sellers(shop_sellers: DataFrame) -> DataFrame:
    """Sellers renamed, values unchanged."""
    return shop_sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def stg_geolocation(geo_points: DataFrame) -> DataFrame:
    """Zip points with exact decimal coordinates; repeated points kept."""
    cast = text_caster(geo_points)
    return geo_points.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        cast(F.col("geolocation_lat"), COORDINATE).alias("latitude"),
        cast(F.col("geolocation_lng"), COORDINATE).alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )


def stg_payments(order_payments: DataFrame) -> DataFrame:
    """One typed row per (order_id, payment_sequential); copies are told as for lines."""
    cast = text_caster(order_payments)
    typed = order_payments.select(
        "order_id",
        F.col("payment_sequential").alias("_sequential"),
        cast(F.col("payment_sequential"), "int").alias("payment_sequential"),
        "payment_type",
        cast(F.col("payment_installments"), "int").alias("payment_installments"),
        cast(F.col("payment_value"), MONEY).alias("payment_value"),
    )
    return typed.dropDuplicates(["order_id", "_sequential"]).drop("_sequential")


def stg_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews typed: score int, two timestamps; comments unchanged."""
    cast = text_caster(order_reviews)
    return order_reviews.select(
        "review_id",
        "order_id",
        cast(_blank_to_null("review_score"), "int").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        to_text_time("review_creation_date", cast).alias("review_created_at"),
        to_text_time("review_answer_timestamp", cast).alias("review_answered_at"),
    )


def stg_category_translation(category_names: DataFrame) -> DataFrame:
    """Category translation renamed."""
    return category_names.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category_name_english"),
    )


def stg_fx_rates(usd_brl_rates: DataFrame) -> DataFrame:
    """Loaded rates typed: date, currencies, six-place rate; load time dropped.

    The rate text is cast exactly to ``decimal(12,6)``, rounding half away from
    zero when it has more places.
    """
    cast = text_caster(usd_brl_rates)
    return usd_brl_rates.select(
        cast(F.col("rate_date"), "date").alias("rate_date"),
        F.col("base").alias("base_currency"),
        F.col("quote").alias("quote_currency"),
        cast(F.col("rate"), RATE).alias("brl_per_usd"),
    )
