"""Compare a Spark result with the rows of a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "shop_orders",
    "order_lines",
    "shop_customers",
    "shop_products",
    "shop_sellers",
    "geo_points",
    "order_payments",
    "order_reviews",
    "category_names",
    "usd_brl_rates",
    "fx_responses",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), str(Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple(("", "") if v is None else (v[0], repr(v[1:])) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        if a[2] is not None and b[2] is not None:
            return a[2] == b[2]
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return a == b


def compare(spark_df, duck_cols, duck_rows_, tol: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB rows; empty when equal."""
    problems: list[str] = []
    if list(spark_df.columns) != list(duck_cols):
        problems.append(f"columns differ: spark={spark_df.columns} duck={duck_cols}")
        return problems
    s_rows = [tuple(_norm(v) if v is not None else None for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) if v is not None else None for v in r) for r in duck_rows_]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duck={len(d_rows)}")
    if not ordered:
        s_rows.sort(key=_sort_key)
        d_rows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not all(_same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark={a} duck={b}")
            if len(problems) > 5:
                break
    return problems
