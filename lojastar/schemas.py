"""Fixed schemas of the raw source tables.

Every business column is text exactly as the feeds deliver it; typing is the
staging layer's job.  Only the load stamps carry real types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


SHOP_ORDERS = T.StructType(
    _text(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    + [T.StructField("extracted_at", T.TimestampNTZType(), True)]
)

ORDER_LINES = T.StructType(
    _text(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    )
)

SHOP_CUSTOMERS = T.StructType(
    _text(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
)

SHOP_PRODUCTS = T.StructType(
    _text(
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
)

SHOP_SELLERS = T.StructType(
    _text("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
)

GEO_POINTS = T.StructType(
    _text(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    )
)

ORDER_PAYMENTS = T.StructType(
    _text(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
)

ORDER_REVIEWS = T.StructType(
    _text(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )
)

CATEGORY_NAMES = T.StructType(
    _text("product_category_name", "product_category_name_english")
)

USD_BRL_RATES = T.StructType(
    _text("rate_date", "base", "quote", "rate")
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)

FX_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("requested", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Source table name -> its fixed schema.
SOURCES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_sellers": SHOP_SELLERS,
    "geo_points": GEO_POINTS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "category_names": CATEGORY_NAMES,
    "usd_brl_rates": USD_BRL_RATES,
    "fx_responses": FX_RESPONSES,
}

# The day stamp that the day-partitioned raw tables carry.
LOAD_DAY = "_loaded_for_date"

RAW_ORDERS = T.StructType(
    list(SHOP_ORDERS.fields[:-1]) + [T.StructField(LOAD_DAY, T.StringType(), True)]
)
RAW_ORDER_LINES = T.StructType(
    list(ORDER_LINES.fields) + [T.StructField(LOAD_DAY, T.StringType(), True)]
)
