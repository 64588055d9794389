"""The warehouse's data-quality suite: 63 check uses over staging and marts."""

from __future__ import annotations

from lojastar.operators.quality import (
    ACCEPTED_VALUES,
    BETWEEN,
    DELIVERED_HAS_DATE,
    IN_SET,
    MEAN_BETWEEN,
    NOT_NULL,
    REGEX,
    RELATIONSHIPS,
    ROW_COUNT,
    ROW_RULE,
    UNIQUE,
    UNIQUE_PROPORTION,
    Check,
)

# Order statuses the shop uses.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Payment types the shop uses.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Review scores.
REVIEW_SCORES = (1, 2, 3, 4, 5)

# An order id is exactly 32 lowercase hex characters (\z: no trailing newline).
ORDER_ID_PATTERN = r"^[0-9a-f]{32}\z"

NOT_NULL_COLUMNS = (
    ("stg_fx_rates", "rate_date"),
    ("stg_fx_rates", "brl_per_usd"),
    ("stg_orders", "order_id"),
    ("stg_orders", "customer_id"),
    ("stg_order_items", "order_id"),
    ("stg_order_items", "price"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "customer_unique_id"),
    ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"),
    ("stg_payments", "order_id"),
    ("stg_payments", "payment_value"),
    ("stg_reviews", "review_id"),
    ("stg_category_translation", "product_category_name"),
    ("dim_customers", "customer_key"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_key"),
    ("dim_sellers", "seller_id"),
    ("dim_geography", "zip_code_prefix"),
    ("dim_dates", "date_day"),
    ("dim_fx_rates", "date_day"),
    ("dim_fx_rates", "brl_per_usd"),
    ("fct_orders", "order_id"),
    ("fct_order_items", "order_item_id"),
    ("fct_order_items", "product_id"),
    ("fct_payments", "payment_id"),
)

UNIQUE_COLUMNS = (
    ("stg_fx_rates", "rate_date"),
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"),
    ("stg_category_translation", "product_category_name"),
    ("dim_customers", "customer_key"),
    ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_id"),
    ("dim_sellers", "seller_key"),
    ("dim_sellers", "seller_id"),
    ("dim_geography", "zip_code_prefix"),
    ("dim_dates", "date_day"),
    ("dim_fx_rates", "date_day"),
    ("fct_orders", "order_id"),
    ("fct_order_items", "order_item_id"),
    ("fct_payments", "payment_id"),
)

NOT_NULL_CHECKS = tuple(Check(NOT_NULL, m, c) for m, c in NOT_NULL_COLUMNS)
UNIQUE_CHECKS = tuple(Check(UNIQUE, m, c) for m, c in UNIQUE_COLUMNS)
ACCEPTED_VALUES_CHECKS = (
    Check(ACCEPTED_VALUES, "stg_orders", "order_status", values=ORDER_STATUSES),
    Check(ACCEPTED_VALUES, "stg_reviews", "review_score", values=REVIEW_SCORES),
    Check(ACCEPTED_VALUES, "fct_orders", "review_score", values=REVIEW_SCORES),
)
RELATIONSHIP_CHECKS = (
    Check(
        RELATIONSHIPS,
        "fct_orders",
        "customer_key",
        parent="dim_customers",
        parent_column="customer_key",
    ),
)
BETWEEN_CHECKS = (
    Check(BETWEEN, "stg_fx_rates", "brl_per_usd", low=1, high=10),
    Check(BETWEEN, "fct_orders", "review_score", low=1, high=5),
    Check(BETWEEN, "fct_orders", "delivery_days", low=0, high=365),
    Check(BETWEEN, "fct_order_items", "price", low=0, high=100000),
    Check(BETWEEN, "fct_order_items", "freight_value", low=0, high=10000),
    Check(BETWEEN, "fct_payments", "payment_value", low=0, high=100000),
)
IN_SET_CHECKS = (
    Check(IN_SET, "fct_orders", "order_status", values=ORDER_STATUSES),
    Check(IN_SET, "fct_payments", "payment_type", values=PAYMENT_TYPES),
)
REGEX_CHECKS = (Check(REGEX, "stg_orders", "order_id", pattern=ORDER_ID_PATTERN),)
UNIQUE_PROPORTION_CHECKS = (
    Check(UNIQUE_PROPORTION, "dim_customers", "customer_unique_id", low=1, high=1),
)
ROW_COUNT_CHECKS = (Check(ROW_COUNT, "fct_orders", None, low=1),)
MEAN_BETWEEN_CHECKS = (Check(MEAN_BETWEEN, "fct_orders", "review_score", low=3.5, high=4.5),)
DELIVERED_WARN_ABOVE = 0
DELIVERED_ERROR_ABOVE = 20
DELIVERED_HAS_DATE_CHECKS = (
    Check(
        DELIVERED_HAS_DATE,
        "stg_orders",
        warn_above=DELIVERED_WARN_ABOVE,
        error_above=DELIVERED_ERROR_ABOVE,
    ),
)

SUITE = (
    NOT_NULL_CHECKS
    + UNIQUE_CHECKS
    + ACCEPTED_VALUES_CHECKS
    + RELATIONSHIP_CHECKS
    + BETWEEN_CHECKS
    + IN_SET_CHECKS
    + REGEX_CHECKS
    + UNIQUE_PROPORTION_CHECKS
    + ROW_COUNT_CHECKS
    + MEAN_BETWEEN_CHECKS
    + DELIVERED_HAS_DATE_CHECKS
)

# Tables each mart is built from; an error in any of them stops the mart.
UPSTREAM = {
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products", "stg_category_translation"),
    "dim_sellers": ("stg_sellers",),
    "dim_geography": ("stg_geolocation",),
    "dim_dates": (),
    "dim_fx_rates": ("stg_fx_rates", "dim_dates"),
    "fct_orders": (
        "stg_orders",
        "stg_customers",
        "stg_order_items",
        "stg_payments",
        "stg_reviews",
        "dim_fx_rates",
    ),
    "fct_order_items": (
        "stg_order_items",
        "stg_products",
        "stg_category_translation",
        "stg_orders",
    ),
    "fct_payments": ("stg_payments",),
}

#: Checks of deliveries, payments and instalments, each with its own condition and thresholds.
GRADED_CHECKS = (
    Check(
        NOT_NULL,
        "stg_orders",
        "delivered_to_customer_at",
        name="delivered_without_date",
        condition="order_status = 'delivered'",
        warn_above=0,
        error_above=20,
    ),
    Check(
        NOT_NULL,
        "fct_orders",
        "total_payment_value",
        name="delivered_without_payment",
        condition="order_status = 'delivered'",
        warn_above=0,
        error_above=20,
    ),
    Check(
        BETWEEN,
        "fct_orders",
        "delivery_days",
        low=0,
        high=365,
        name="delivery_days_range",
        condition="delivery_days IS NOT NULL",
        error_above=0,
    ),
    Check(
        ROW_RULE,
        "fct_payments",
        rule="payment_installments >= 1",
        name="card_instalments",
        condition="payment_type = 'credit_card'",
        warn_above=0,
        error_above=None,
    ),
)
