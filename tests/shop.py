"""A tiny shop written as source tables, for tests with hand-worked answers.

All rows are made up for the tests.  Five orders in January 2017 exercise
fan-out, weekend rates, rounding ties, late deliveries, missing deliveries,
missing customers, missing estimates and payments.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from lojastar.schemas import SOURCES


def oid(name: str) -> str:
    """A 32-character lowercase hex id for a short name."""
    return hashlib.md5(name.encode()).hexdigest()


EXTRACTED = dt.datetime(2017, 2, 1)

ORDERS = [
    # order, customer, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", "2017-01-06 10:00:00", "2017-01-16 22:00:00", "2017-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2017-01-08 12:00:00", "2017-01-20 06:00:00", "2017-01-20 00:00:00"),
    ("o3", "c3", "delivered", "2017-01-09 00:00:00", "", "2017-01-25 00:00:00"),
    ("o4", "c9", "canceled", "2017-01-05 09:00:00", None, "2017-01-25 00:00:00"),
    ("o5", "c5", "delivered", "2017-01-09 06:00:00", "2017-01-11 06:00:00", ""),
]
LINES = [
    ("o1", "1", "p1", "s1", "100.00", "10.00"),
    ("o1", "2", "p2", "s1", "45.00", "5.00"),
    ("o2", "1", "p3", "s2", "8.00", "2.00"),
    ("o3", "1", "p1", "s2", "60.00", "5.00"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "1", "100.00"),
    ("o1", "2", "voucher", "1", "60.00"),
    ("o2", "1", "boleto", "1", "10.00"),
    ("o3", "1", "credit_card", "2", "65.00"),
    ("o4", "1", "credit_card", "1", "30.00"),
]
REVIEWS = [
    ("r1", "o1", "5", "2017-01-17 00:00:00"),
    ("r2", "o1", "3", "2017-01-18 00:00:00"),
    ("r3", "o2", "1", "2017-01-21 00:00:00"),
]
CUSTOMERS = [
    ("c1", "u1", "13000", "campinas", "SP"),
    ("c2", "u1", "24000", "niteroi", "RJ"),
    ("c3", "u2", "38000", "uberaba", "MG"),
    ("c5", "u3", "11000", "santos", "SP"),
]
PRODUCTS = [
    ("p1", "beleza", "1", "100", "10", "10", "10"),
    ("p2", "pc_gamer", "2", "2000.5", "40", "30", "20"),
    ("p3", None, "", "", "", "", ""),
]
CATEGORIES = [("beleza", "beauty"), ("cama", "bed")]
RATES = [("2017-01-06", "USD", "BRL", "3.2"), ("2017-01-09", "USD", "BRL", "3.25")]
LOADED = dt.datetime(2017, 1, 10, tzinfo=dt.timezone.utc)


def write_shop(spark, folder: str, **overrides) -> str:
    """Write the shop's source tables to ``folder``; ``overrides`` replace tables' rows."""
    tables = {
        "shop_orders": [
            (oid(o), oid(c), s, p, "2017-01-06 11:00:00", None, d, e, EXTRACTED)
            for o, c, s, p, d, e in ORDERS
        ],
        "order_lines": [
            (oid(o), n, p, s, "2017-01-10 00:00:00", pr, fr) for o, n, p, s, pr, fr in LINES
        ],
        "shop_customers": [(oid(c), u, z, city, st) for c, u, z, city, st in CUSTOMERS],
        "shop_products": PRODUCTS,
        "shop_sellers": [("s1", "01037", "sao paulo", "SP"), ("s2", "20000", "rio", "RJ")],
        "geo_points": [
            ("13000", "-22.9", "-47.06", "campinas", "SP"),
            ("13000", "-22.9", "-47.06", "campinas", "SP"),
            ("13000", "-23.0", "-47.00", "Campinas", "sp"),
        ],
        "order_payments": [(oid(o), q, t, i, v) for o, q, t, i, v in PAYMENTS],
        "order_reviews": [
            (r, oid(o), s, None, "bom\r\nproduto", c, c) for r, o, s, c in REVIEWS
        ],
        "category_names": CATEGORIES,
        "usd_brl_rates": [(d, b, q, r, LOADED) for d, b, q, r in RATES],
        "fx_responses": [],
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
