"""Reference SQL (DuckDB dialect) for the warehouse's queries.

Each entry states what a query returns, written directly over the source
tables (registered as views under their names) and independently of the Spark
plans; the tests run both and compare.  Exact decimal rounding is done with
integer arithmetic, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from lojastar.plans.quarantine import QUARANTINE_SQL

NULL_PART = "'_dbt_utils_surrogate_key_null_'"


def _key(*parts: str) -> str:
    """MD5 surrogate key of text parts, NULL parts written as the placeholder."""
    return "md5(" + " || '-' || ".join(
        f"coalesce(CAST({p} AS VARCHAR), {NULL_PART})" for p in parts
    ) + ")"


def _round_ratio(num: str, den: str, places: int) -> str:
    """num / den (whole numbers) rounded half away from zero to ``places``."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) "
        f"// (2 * abs({d}))))"
    )
    scaled = (
        f"CAST({q} AS DECIMAL(30,0))"
        if places == 0
        else f"CAST({q} AS DECIMAL(30,0)) * CAST('{1 / 10 ** places:.{places}f}' AS DECIMAL({places + 1},{places}))"
    )
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {scaled} END)"


def _usd(amount: str, rate: str) -> str:
    # (A/100) / (R/10^6) == A * 10^6 / (R * 100)
    return _round_ratio(
        f"CAST({amount} * 100 AS HUGEINT) * 1000000",
        f"CAST({rate} * 1000000 AS HUGEINT) * 100",
        2,
    )


def _ts(col: str) -> str:
    return f"CAST(NULLIF({col}, '') AS TIMESTAMP)"


CTES: dict[str, str] = {
    "current_orders": """
        SELECT * EXCLUDE (rn, extracted_at) FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
          FROM shop_orders) WHERE rn = 1""",
    "stg_orders": f"""
        SELECT order_id, customer_id, order_status,
          {_ts('order_purchase_timestamp')} AS purchased_at,
          {_ts('order_approved_at')} AS approved_at,
          {_ts('order_delivered_carrier_date')} AS delivered_to_carrier_at,
          {_ts('order_delivered_customer_date')} AS delivered_to_customer_at,
          {_ts('order_estimated_delivery_date')} AS estimated_delivery_at
        FROM current_orders""",
    "stg_order_items": f"""
        SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_number, product_id, seller_id,
          {_ts('shipping_limit_date')} AS shipping_limit_at,
          CAST(price AS DECIMAL(12,2)) AS price, CAST(freight_value AS DECIMAL(12,2)) AS freight_value
        FROM (SELECT DISTINCT * FROM order_lines)""",
    "stg_customers": """
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
          customer_city AS city, customer_state AS state FROM shop_customers""",
    "stg_products": """
        SELECT product_id, product_category_name,
          CAST(NULLIF(product_photos_qty, '') AS INTEGER) AS product_photos_qty,
          CAST(NULLIF(product_weight_g, '') AS DECIMAL(18,4)) AS product_weight_g,
          CAST(NULLIF(product_length_cm, '') AS DECIMAL(18,4)) AS product_length_cm,
          CAST(NULLIF(product_height_cm, '') AS DECIMAL(18,4)) AS product_height_cm,
          CAST(NULLIF(product_width_cm, '') AS DECIMAL(18,4)) AS product_width_cm
        FROM shop_products""",
    "stg_sellers": """
        SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix, seller_city AS city,
          seller_state AS state FROM shop_sellers""",
    "stg_geolocation": """
        SELECT geolocation_zip_code_prefix AS zip_code_prefix,
          CAST(geolocation_lat AS DECIMAL(23,20)) AS latitude,
          CAST(geolocation_lng AS DECIMAL(23,20)) AS longitude,
          geolocation_city AS city, geolocation_state AS state FROM geo_points""",
    "stg_payments": """
        SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
          CAST(payment_installments AS INTEGER) AS payment_installments,
          CAST(payment_value AS DECIMAL(12,2)) AS payment_value
        FROM (SELECT DISTINCT * FROM order_payments)""",
    "stg_reviews": f"""
        SELECT review_id, order_id, CAST(NULLIF(review_score, '') AS INTEGER) AS review_score,
          review_comment_title, review_comment_message,
          {_ts('review_creation_date')} AS review_created_at,
          {_ts('review_answer_timestamp')} AS review_answered_at
        FROM order_reviews""",
    "stg_category_translation": """
        SELECT product_category_name, product_category_name_english AS category_name_english
        FROM category_names""",
    "stg_fx_rates": """
        SELECT CAST(rate_date AS DATE) AS rate_date, base AS base_currency, quote AS quote_currency,
          CAST(rate AS DECIMAL(12,6)) AS brl_per_usd FROM usd_brl_rates""",
    "dim_dates": """
        SELECT CAST(d AS DATE) AS date_day
        FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) t(d)""",
    "asof_rates": """
        SELECT d.date_day, r.rate_date, r.brl_per_usd
        FROM dim_dates d ASOF JOIN stg_fx_rates r ON d.date_day >= r.rate_date""",
    "dim_fx_rates": "SELECT date_day, brl_per_usd FROM asof_rates",
    "orders_enriched": """
        SELECT o.order_id, o.customer_id, c.customer_unique_id, c.state AS customer_state,
          c.city AS customer_city, o.order_status, o.purchased_at, o.approved_at,
          o.delivered_to_customer_at, o.estimated_delivery_at,
          date_diff('second', o.purchased_at, o.delivered_to_customer_at) AS delivery_seconds,
          date_diff('second', o.estimated_delivery_at, o.delivered_to_customer_at) AS vs_estimate_seconds,
          date_diff('second', o.purchased_at, o.delivered_to_customer_at) / 86400.0 AS delivery_days,
          date_diff('second', o.estimated_delivery_at, o.delivered_to_customer_at) / 86400.0
            AS delivery_vs_estimate_days,
          CASE WHEN o.delivered_to_customer_at IS NULL THEN NULL
               WHEN o.delivered_to_customer_at <= o.estimated_delivery_at THEN TRUE
               ELSE FALSE END AS delivered_on_time
        FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id""",
    "order_items_enriched": """
        SELECT i.order_id, i.order_item_number, i.product_id, i.seller_id,
          coalesce(t.category_name_english, p.product_category_name, 'unknown') AS product_category,
          i.price, i.freight_value,
          CAST(i.price + i.freight_value AS DECIMAL(13,2)) AS gross_item_value,
          o.purchased_at, CAST(o.purchased_at AS DATE) AS order_date
        FROM stg_order_items i
        LEFT JOIN stg_products p ON i.product_id = p.product_id
        LEFT JOIN stg_category_translation t ON p.product_category_name = t.product_category_name
        LEFT JOIN stg_orders o ON i.order_id = o.order_id""",
    "order_item_rollup": """
        SELECT order_id, count(*) AS item_count, sum(price) AS items_price,
          sum(freight_value) AS freight_value
        FROM stg_order_items GROUP BY order_id""",
    "order_payment_rollup": """
        SELECT order_id, sum(payment_value) AS total_payment_value, count(*) AS payment_count
        FROM stg_payments GROUP BY order_id""",
    "order_review_rollup": """
        SELECT order_id, max(review_score) AS review_score FROM stg_reviews GROUP BY order_id""",
    "dim_customers": f"""
        SELECT customer_unique_id, {_key('customer_unique_id')} AS customer_key,
          count(DISTINCT customer_id) AS order_account_count,
          max(state) AS customer_state, max(city) AS customer_city
        FROM stg_customers GROUP BY customer_unique_id""",
    "dim_products": f"""
        SELECT p.product_id, {_key('p.product_id')} AS product_key,
          coalesce(t.category_name_english, p.product_category_name, 'unknown') AS product_category,
          p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
          p.product_photos_qty
        FROM stg_products p
        LEFT JOIN stg_category_translation t ON p.product_category_name = t.product_category_name""",
    "dim_sellers": f"""
        SELECT seller_id, {_key('seller_id')} AS seller_key, state AS seller_state,
          city AS seller_city, zip_code_prefix FROM stg_sellers""",
    "dim_geography": """
        SELECT zip_code_prefix, max(state) AS state, max(city) AS city,
          CAST(avg(latitude) AS DOUBLE) AS latitude, CAST(avg(longitude) AS DOUBLE) AS longitude
        FROM stg_geolocation GROUP BY zip_code_prefix""",
    "fct_orders_full": f"""
        SELECT e.order_id, {_key('e.customer_unique_id')} AS customer_key, e.order_status,
          e.purchased_at, CAST(e.purchased_at AS DATE) AS order_date, e.customer_state,
          e.delivery_days, e.delivery_vs_estimate_days, e.delivered_on_time,
          e.delivery_seconds, e.vs_estimate_seconds,
          CAST(coalesce(i.item_count, 0) AS BIGINT) AS item_count,
          CAST(i.items_price AS DECIMAL(22,2)) AS items_price,
          CAST(i.freight_value AS DECIMAL(22,2)) AS freight_value,
          CAST(p.total_payment_value AS DECIMAL(22,2)) AS total_payment_value,
          fx.brl_per_usd,
          CAST({_usd('p.total_payment_value', 'fx.brl_per_usd')} AS DECIMAL(22,2))
            AS total_payment_value_usd,
          r.review_score
        FROM orders_enriched e
        LEFT JOIN order_item_rollup i ON e.order_id = i.order_id
        LEFT JOIN order_payment_rollup p ON e.order_id = p.order_id
        LEFT JOIN order_review_rollup r ON e.order_id = r.order_id
        LEFT JOIN dim_fx_rates fx ON CAST(e.purchased_at AS DATE) = fx.date_day""",
    "fct_orders": """
        SELECT order_id, customer_key, order_status, purchased_at, order_date, customer_state,
          delivery_days, delivery_vs_estimate_days, delivered_on_time, item_count, items_price,
          freight_value, total_payment_value, brl_per_usd, total_payment_value_usd, review_score
        FROM fct_orders_full""",
    "fct_order_items": f"""
        SELECT {_key('order_id', 'order_item_number')} AS order_item_id, order_id,
          order_item_number, product_id, seller_id, product_category, price, freight_value,
          gross_item_value, order_date
        FROM order_items_enriched""",
    "fct_payments": f"""
        SELECT {_key('order_id', 'payment_sequential')} AS payment_id, order_id,
          payment_sequential, payment_type, payment_installments, payment_value
        FROM stg_payments""",
}

# Which CTEs each CTE reads, so a query pulls in only what it needs.
_DEPENDS = {
    "stg_orders": ["current_orders"],
    "asof_rates": ["dim_dates", "stg_fx_rates"],
    "dim_fx_rates": ["asof_rates"],
    "orders_enriched": ["stg_orders", "stg_customers"],
    "order_items_enriched": [
        "stg_order_items",
        "stg_products",
        "stg_category_translation",
        "stg_orders",
    ],
    "order_item_rollup": ["stg_order_items"],
    "order_payment_rollup": ["stg_payments"],
    "order_review_rollup": ["stg_reviews"],
    "dim_customers": ["stg_customers"],
    "dim_products": ["stg_products", "stg_category_translation"],
    "dim_sellers": ["stg_sellers"],
    "dim_geography": ["stg_geolocation"],
    "fct_orders_full": [
        "orders_enriched",
        "order_item_rollup",
        "order_payment_rollup",
        "order_review_rollup",
        "dim_fx_rates",
    ],
    "fct_orders": ["fct_orders_full"],
    "fct_order_items": ["order_items_enriched"],
    "fct_payments": ["stg_payments"],
}


def _closure(names: list[str]) -> list[str]:
    out: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPENDS.get(n, []):
            visit(d)
        if n not in out:
            out.append(n)

    for n in names:
        visit(n)
    return out


def with_ctes(uses: list[str], body: str) -> str:
    """``body`` preceded by the CTEs it uses and everything they read."""
    ctes = ",\n".join(f"{n} AS ({CTES[n]})" for n in _closure(uses))
    return f"WITH {ctes}\n{body}"


def _select_all(name: str) -> str:
    return with_ctes([name], f"SELECT * FROM {name}")


# ---------------------------------------------------------------- checks
def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _check_sql(kind: str) -> tuple[list[str], str]:
    """(CTEs used, SELECT of (model, column_name, failures)) for one kind of check."""
    from lojastar.plans import suite as S

    def lit(v) -> str:
        return f"'{v}'" if isinstance(v, str) else str(v)

    parts: list[str] = []
    uses: list[str] = []
    if kind == "check_not_null":
        for m, c in S.NOT_NULL_COLUMNS:
            uses.append(m)
            parts.append(
                f"SELECT '{m}' AS model, '{c}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {m}"
            )
    elif kind == "check_unique":
        for m, c in S.UNIQUE_COLUMNS:
            uses.append(m)
            parts.append(
                f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS failures "
                f"FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
            )
    elif kind == "check_accepted_values":
        for ch in S.ACCEPTED_VALUES_CHECKS:
            uses.append(ch.model)
            vals = ", ".join(lit(v) for v in ch.values)
            parts.append(
                f"SELECT '{ch.model}' AS model, '{ch.column}' AS column_name, "
                f"CAST(count(DISTINCT {ch.column}) FILTER (WHERE {ch.column} NOT IN ({vals})) "
                f"AS BIGINT) AS failures FROM {ch.model}"
            )
    elif kind == "check_relationships":
        uses += ["fct_orders", "dim_customers"]
        parts.append(
            "SELECT 'fct_orders' AS model, 'customer_key' AS column_name, "
            "CAST(count(*) AS BIGINT) AS failures FROM fct_orders f "
            "WHERE f.customer_key IS NOT NULL AND f.customer_key NOT IN "
            "(SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)"
        )
    elif kind == "check_between":
        for ch in S.BETWEEN_CHECKS:
            uses.append(ch.model)
            parts.append(
                f"SELECT '{ch.model}' AS model, '{ch.column}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {ch.column} < {ch.low} OR {ch.column} > {ch.high}) "
                f"AS BIGINT) AS failures FROM {ch.model}"
            )
    elif kind == "check_in_set":
        for ch in S.IN_SET_CHECKS:
            uses.append(ch.model)
            vals = ", ".join(lit(v) for v in ch.values)
            parts.append(
                f"SELECT '{ch.model}' AS model, '{ch.column}' AS column_name, "
                f"CAST(count(*) FILTER (WHERE {ch.column} IS NULL OR {ch.column} NOT IN ({vals})) "
                f"AS BIGINT) AS failures FROM {ch.model}"
            )
    elif kind == "check_regex":
        uses.append("stg_orders")
        parts.append(
            "SELECT 'stg_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER "
            "(WHERE order_id IS NOT NULL AND NOT regexp_full_match(order_id, '[0-9a-f]{32}')) "
            "AS BIGINT) AS failures FROM stg_orders"
        )
    return uses, _union(parts)


ORACLE_SQL: dict[str, str] = {}

for _name in (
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
    "order_items_enriched",
    "order_item_rollup",
    "order_payment_rollup",
    "order_review_rollup",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_geography",
    "dim_fx_rates",
    "fct_orders",
    "fct_order_items",
    "fct_payments",
):
    ORACLE_SQL[_name] = _select_all(_name)

ORACLE_SQL["orders_enriched"] = with_ctes(
    ["orders_enriched"],
    "SELECT * EXCLUDE (delivery_seconds, vs_estimate_seconds) FROM orders_enriched",
)
ORACLE_SQL["asof_join"] = with_ctes(["asof_rates"], "SELECT * FROM asof_rates")
ORACLE_SQL["rate_intervals"] = with_ctes(
    ["stg_fx_rates"],
    "SELECT rate_date, brl_per_usd, lead(rate_date) OVER (ORDER BY rate_date) AS next_rate_date "
    "FROM stg_fx_rates",
)
ORACLE_SQL["surrogate_key"] = with_ctes(
    ["stg_orders", "stg_customers"],
    f"SELECT o.order_id, c.customer_unique_id, {_key('c.customer_unique_id')} AS customer_key, "
    f"{_key('o.order_id', 'c.customer_unique_id')} AS order_person_key "
    "FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id",
)
ORACLE_SQL["currency_convert"] = with_ctes(
    ["stg_payments", "stg_orders", "dim_fx_rates"],
    "SELECT p.order_id, p.payment_sequential, p.payment_value, fx.brl_per_usd, "
    f"CAST({_usd('p.payment_value', 'fx.brl_per_usd')} AS DECIMAL(22,2)) AS payment_value_usd "
    "FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id "
    "LEFT JOIN dim_fx_rates fx ON CAST(o.purchased_at AS DATE) = fx.date_day",
)

# Dashboard and analysis reports.
ORACLE_SQL["total_orders"] = with_ctes(
    ["fct_orders"], "SELECT CAST(count(*) AS BIGINT) AS orders FROM fct_orders"
)
ORACLE_SQL["total_gmv"] = with_ctes(
    ["fct_orders"],
    "SELECT CAST(round(sum(total_payment_value), 0) AS DECIMAL(22,0)) AS gmv FROM fct_orders",
)
ORACLE_SQL["monthly_gmv"] = with_ctes(
    ["fct_orders"],
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, "
    "CAST(round(sum(total_payment_value), 2) AS DECIMAL(22,2)) AS gmv "
    "FROM fct_orders GROUP BY 1 ORDER BY 1",
)
ORACLE_SQL["top_states"] = with_ctes(
    ["fct_orders"],
    "SELECT customer_state, CAST(count(*) AS BIGINT) AS orders FROM fct_orders "
    "WHERE customer_state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 12",
)
ORACLE_SQL["delivery_by_review_score"] = with_ctes(
    ["fct_orders_full"],
    "SELECT review_score, CAST("
    + _round_ratio("sum(delivery_seconds)", "count(*) * 86400", 1)
    + " AS DECIMAL(10,1)) AS avg_delivery_days FROM fct_orders_full "
    "WHERE review_score IS NOT NULL AND delivery_seconds IS NOT NULL GROUP BY 1 ORDER BY 1",
)
ORACLE_SQL["top_categories"] = with_ctes(
    ["fct_order_items"],
    "SELECT product_category, CAST(round(sum(gross_item_value), 2) AS DECIMAL(22,2)) AS revenue "
    "FROM fct_order_items WHERE product_category IS NOT NULL GROUP BY 1 "
    "ORDER BY 2 DESC, 1 ASC LIMIT 12",
)
ORACLE_SQL["monthly_fx_average"] = with_ctes(
    ["dim_fx_rates"],
    "SELECT CAST(date_trunc('month', date_day) AS DATE) AS month, CAST("
    + _round_ratio("sum(CAST(brl_per_usd * 1000000 AS HUGEINT))", "count(*) * 1000000", 4)
    + " AS DECIMAL(12,4)) AS brl_per_usd FROM dim_fx_rates GROUP BY 1 ORDER BY 1",
)
ORACLE_SQL["delivery_vs_estimate_by_state"] = with_ctes(
    ["fct_orders_full"],
    "SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders, "
    "sum(delivery_seconds) / count(*) / 86400.0 AS avg_delivery_days, "
    "sum(vs_estimate_seconds) / count(vs_estimate_seconds) / 86400.0 "
    "AS avg_delivery_vs_estimate_days "
    "FROM fct_orders_full WHERE customer_state IS NOT NULL AND delivery_seconds IS NOT NULL "
    "GROUP BY 1",
)
ORACLE_SQL["review_delay_correlation"] = with_ctes(
    ["fct_orders"],
    "SELECT CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) < 2 "
    "OR var_samp(review_score) = 0 OR var_samp(delivery_vs_estimate_days) = 0 THEN NULL "
    "ELSE corr(review_score, delivery_vs_estimate_days) END AS r FROM fct_orders "
    "WHERE review_score IS NOT NULL AND delivery_vs_estimate_days IS NOT NULL",
)
ORACLE_SQL["gmv_by_category_region"] = with_ctes(
    ["fct_order_items", "fct_orders"],
    "SELECT CAST(date_trunc('month', i.order_date) AS DATE) AS month, i.product_category, "
    "o.customer_state, CAST(sum(i.gross_item_value) AS DECIMAL(22,2)) AS gross_value_brl, "
    f"CAST(sum({_usd('i.gross_item_value', 'o.brl_per_usd')}) AS DECIMAL(22,2)) AS gross_value_usd "
    "FROM fct_order_items i JOIN fct_orders o ON i.order_id = o.order_id GROUP BY 1, 2, 3",
)
ORACLE_SQL["seller_on_time_rate"] = with_ctes(
    ["fct_order_items", "fct_orders"],
    "SELECT p.seller_id, CAST(count(o.delivered_on_time) AS BIGINT) AS delivered_orders, "
    "CAST(count(*) FILTER (WHERE o.delivered_on_time) AS BIGINT) AS on_time_orders, "
    "CASE WHEN count(o.delivered_on_time) = 0 THEN NULL ELSE "
    "count(*) FILTER (WHERE o.delivered_on_time) / count(o.delivered_on_time) END AS on_time_rate "
    "FROM (SELECT DISTINCT seller_id, order_id FROM fct_order_items) p "
    "JOIN fct_orders o ON p.order_id = o.order_id GROUP BY 1",
)
ORACLE_SQL["repeat_customer_rate"] = with_ctes(
    ["dim_customers"],
    "SELECT CAST(count(*) AS BIGINT) AS customers, "
    "CAST(count(*) FILTER (WHERE order_account_count > 1) AS BIGINT) AS repeat_customers, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE "
    "count(*) FILTER (WHERE order_account_count > 1) / count(*) END AS repeat_rate "
    "FROM dim_customers",
)

# Data-quality checks.
for _kind in (
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_between",
    "check_in_set",
    "check_regex",
):
    _uses, _body = _check_sql(_kind)
    ORACLE_SQL[_kind] = with_ctes(_uses, _body)

ORACLE_SQL["check_unique_proportion"] = with_ctes(
    ["dim_customers"],
    "SELECT 'dim_customers' AS model, 'customer_unique_id' AS column_name, p AS proportion, "
    "(p IS NULL OR p = 1) AS passed FROM (SELECT CASE WHEN count(customer_unique_id) = 0 "
    "THEN NULL ELSE count(DISTINCT customer_unique_id) / count(customer_unique_id) END AS p "
    "FROM dim_customers)",
)
ORACLE_SQL["check_row_count"] = with_ctes(
    ["fct_orders"],
    "SELECT 'fct_orders' AS model, CAST(count(*) AS BIGINT) AS row_count, "
    "count(*) >= 1 AS passed FROM fct_orders",
)
ORACLE_SQL["check_mean_between"] = with_ctes(
    ["fct_orders"],
    "SELECT 'fct_orders' AS model, 'review_score' AS column_name, m AS mean, "
    "(m IS NULL OR (m >= 3.5 AND m <= 4.5)) AS passed "
    "FROM (SELECT avg(review_score) AS m FROM fct_orders)",
)
ORACLE_SQL["check_delivered_has_date"] = with_ctes(
    ["stg_orders"],
    "SELECT order_id, order_status, delivered_to_customer_at FROM stg_orders "
    "WHERE order_status = 'delivered' AND delivered_to_customer_at IS NULL",
)
ORACLE_SQL["check_severity"] = with_ctes(
    ["stg_orders"],
    "SELECT CAST(n AS BIGINT) AS failures, CASE WHEN n = 0 THEN 'pass' WHEN n <= 20 THEN 'warn' "
    "ELSE 'error' END AS status FROM (SELECT count(*) AS n FROM stg_orders "
    "WHERE order_status = 'delivered' AND delivered_to_customer_at IS NULL)",
)


def _gate_sql() -> str:
    uses: list[str] = []
    parts: list[str] = []
    for kind in (
        "check_not_null",
        "check_unique",
        "check_accepted_values",
        "check_relationships",
        "check_between",
        "check_in_set",
        "check_regex",
    ):
        u, body = _check_sql(kind)
        uses += u
        parts.append(
            f"SELECT model, '{kind}' AS check_name, column_name, failures FROM ({body})"
        )
    uses += ["dim_customers", "fct_orders", "stg_orders"]
    parts.append(
        "SELECT 'dim_customers', 'check_unique_proportion', 'customer_unique_id', "
        "CAST(CASE WHEN count(customer_unique_id) = 0 OR count(DISTINCT customer_unique_id) "
        "= count(customer_unique_id) THEN 0 ELSE 1 END AS BIGINT) FROM dim_customers"
    )
    parts.append(
        "SELECT 'fct_orders', 'check_row_count', NULL, "
        "CAST(CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END AS BIGINT) FROM fct_orders"
    )
    parts.append(
        "SELECT 'fct_orders', 'check_mean_between', 'review_score', CAST(CASE WHEN "
        "avg(review_score) IS NULL OR avg(review_score) BETWEEN 3.5 AND 4.5 THEN 0 ELSE 1 END "
        "AS BIGINT) FROM fct_orders"
    )
    parts.append(
        "SELECT 'stg_orders', 'check_delivered_has_date', NULL, CAST(count(*) AS BIGINT) "
        "FROM stg_orders WHERE order_status = 'delivered' AND delivered_to_customer_at IS NULL"
    )
    body = (
        "SELECT model, check_name, column_name, failures, CASE "
        "WHEN check_name = 'check_delivered_has_date' THEN "
        "(CASE WHEN failures = 0 THEN 'pass' WHEN failures <= 20 THEN 'warn' ELSE 'error' END) "
        "WHEN failures > 0 THEN 'error' ELSE 'pass' END AS status FROM ("
        + _union(parts)
        + ")"
    )
    return with_ctes(list(dict.fromkeys(uses)), body)


ORACLE_SQL["quality_gate"] = _gate_sql()

# Loads.
_RAW_ORDER_COLS = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"
)
ORACLE_SQL["daily_order_load"] = with_ctes(
    ["current_orders"],
    f"SELECT {_RAW_ORDER_COLS}, substr(order_purchase_timestamp, 1, 10) AS _loaded_for_date "
    "FROM current_orders WHERE substr(order_purchase_timestamp, 1, 10) IN "
    "('2017-11-24', '2018-10-31')",
)
ORACLE_SQL["range_backfill"] = with_ctes(
    ["current_orders"],
    f"SELECT {_RAW_ORDER_COLS}, substr(order_purchase_timestamp, 1, 10) AS _loaded_for_date "
    "FROM current_orders WHERE substr(order_purchase_timestamp, 1, 10) "
    "BETWEEN '2017-01-01' AND '2017-03-31'",
)
ORACLE_SQL["reference_full_refresh"] = _union(
    [
        f"SELECT '{raw}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {src}"
        for raw, src in (
            ("customers", "shop_customers"),
            ("products", "shop_products"),
            ("sellers", "shop_sellers"),
            ("geolocation", "geo_points"),
            ("order_payments", "order_payments"),
            ("order_reviews", "order_reviews"),
            ("category_translation", "category_names"),
        )
    ]
)
ORACLE_SQL["mart_rebuild"] = with_ctes(
    [
        "dim_customers",
        "dim_products",
        "dim_sellers",
        "dim_geography",
        "dim_dates",
        "dim_fx_rates",
        "fct_orders",
        "fct_order_items",
        "fct_payments",
    ],
    _union(
        [
            f"SELECT '{m}' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM {m}"
            for m in (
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
        ]
    ),
)

ORACLE_SQL["daily_feed_stream"] = with_ctes(
    ["current_orders"],
    f"SELECT {_RAW_ORDER_COLS}, substr(order_purchase_timestamp, 1, 10) AS _loaded_for_date "
    "FROM current_orders",
)

# Monthly runs from 2016-10-01 to 2019-02-01: each order's status as of each
# run, with a new version wherever it differs from the previous run's.
ORACLE_SQL["order_status_snapshot"] = f"""
WITH runs AS (
  SELECT CAST(r AS TIMESTAMP) AS as_of
  FROM range(TIMESTAMP '2016-10-01', TIMESTAMP '2019-02-02', INTERVAL 1 MONTH) t(r)),
seen AS (
  SELECT r.as_of, s.order_id,
    arg_max(s.order_status, s.extracted_at) AS order_status,
    arg_max({_ts('s.order_purchase_timestamp')}, s.extracted_at) AS purchased_at
  FROM runs r JOIN shop_orders s ON s.extracted_at < r.as_of
  GROUP BY r.as_of, s.order_id),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR order_status IS DISTINCT FROM lag(order_status) OVER w AS opens
  FROM seen WINDOW w AS (PARTITION BY order_id ORDER BY as_of)),
versions AS (SELECT order_id, order_status, purchased_at, as_of AS valid_from FROM marked WHERE opens)
SELECT order_id, order_status, purchased_at, valid_from,
  lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to
FROM versions"""

DIM_DATES_SQL = with_ctes(
    ["dim_dates"],
    "SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, "
    "CAST(quarter(date_day) AS INTEGER) AS quarter, CAST(month(date_day) AS INTEGER) AS month, "
    "CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, "
    "dayname(date_day) AS day_name, dayofweek(date_day) IN (0, 6) AS is_weekend FROM dim_dates",
)
ORACLE_SQL["payment_type_mix"] = with_ctes(
    ["stg_payments", "stg_orders"],
    "SELECT month, payment_type, payments, payment_value, "
    "CASE WHEN sum(payment_value) OVER (PARTITION BY month) = 0 THEN NULL ELSE "
    "CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER (PARTITION BY month) AS DOUBLE) "
    "END AS value_share FROM (SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, "
    "p.payment_type, CAST(count(*) AS BIGINT) AS payments, "
    "CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS payment_value "
    "FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id GROUP BY 1, 2)",
)
ORACLE_SQL["review_response_hours"] = with_ctes(
    ["stg_reviews"],
    "SELECT review_score, CAST(count(*) AS BIGINT) AS answered_reviews, "
    "sum(date_diff('second', review_created_at, review_answered_at)) / count(*) / 3600.0 "
    "AS avg_response_hours FROM stg_reviews "
    "WHERE review_created_at IS NOT NULL AND review_answered_at IS NOT NULL GROUP BY 1",
)
ORACLE_SQL["quality_report"] = ORACLE_SQL["quality_gate"]

ORACLE_SQL["fulfilment_stage_hours"] = with_ctes(
    ["stg_orders"],
    "SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, "
    + ", ".join(
        f"CAST(count(date_diff('second', {a}, {b})) AS BIGINT) AS {n}_orders, "
        f"CASE WHEN count(date_diff('second', {a}, {b})) = 0 THEN NULL ELSE "
        f"sum(date_diff('second', {a}, {b})) / (count(date_diff('second', {a}, {b})) * 3600.0) "
        f"END AS avg_{n}_hours"
        for n, a, b in (
            ("approval", "purchased_at", "approved_at"),
            ("carrier", "approved_at", "delivered_to_carrier_at"),
            ("delivery", "delivered_to_carrier_at", "delivered_to_customer_at"),
        )
    )
    + " FROM stg_orders GROUP BY 1",
)

ORACLE_SQL["seller_late_share_by_state"] = with_ctes(
    ["stg_orders"],
    "SELECT seller_state, CAST(count(*) AS BIGINT) AS delivered_orders, "
    "CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders, "
    "count(*) FILTER (WHERE late) / count(*) AS late_share, "
    "CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE late) / count(*) DESC) AS INTEGER) AS late_rank "
    "FROM (SELECT DISTINCT s.seller_state, o.order_id, "
    "o.delivered_to_customer_at > o.estimated_delivery_at AS late "
    "FROM order_lines l JOIN shop_sellers s ON l.seller_id = s.seller_id "
    "JOIN stg_orders o ON l.order_id = o.order_id WHERE o.delivered_to_customer_at IS NOT NULL) "
    "GROUP BY seller_state",
)
ORACLE_SQL["category_monthly_growth"] = with_ctes(
    ["fct_order_items"],
    "SELECT product_category, month, revenue, "
    "CAST(revenue - before AS DECIMAL(22,2)) AS revenue_change, "
    "CASE WHEN before = 0 THEN NULL ELSE CAST(revenue - before AS DOUBLE) / CAST(before AS DOUBLE) END "
    "AS growth_rate FROM (SELECT m.product_category, m.month, "
    "CAST(coalesce(sum(i.gross_item_value), 0) AS DECIMAL(22,2)) AS revenue, "
    "lag(CAST(coalesce(sum(i.gross_item_value), 0) AS DECIMAL(22,2))) "
    "OVER (PARTITION BY m.product_category ORDER BY m.month) AS before "
    "FROM (SELECT product_category, CAST(unnest(generate_series(date_trunc('month', min(order_date)), "
    "(SELECT date_trunc('month', max(order_date)) FROM fct_order_items), INTERVAL 1 MONTH)) AS DATE) AS month "
    "FROM fct_order_items WHERE order_date IS NOT NULL GROUP BY 1) m LEFT JOIN fct_order_items i "
    "ON i.product_category IS NOT DISTINCT FROM m.product_category "
    "AND date_trunc('month', i.order_date) = m.month GROUP BY 1, 2)",
)

ORACLE_SQL["customer_cohort_retention"] = with_ctes(
    ["orders_enriched"],
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first, "
    "CAST(count(DISTINCT p) AS BIGINT) AS active_customers, CAST(any_value(size) AS BIGINT) AS cohort_customers, "
    "count(DISTINCT p) / any_value(size) AS retention_rate FROM ("
    "SELECT p, month, cohort_month, (SELECT count(*) FROM (SELECT min(purchased_at) AS first FROM orders_enriched "
    "WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id) "
    "WHERE date_trunc('month', first) = cohort_month) AS size FROM ("
    "SELECT customer_unique_id AS p, CAST(date_trunc('month', purchased_at) AS DATE) AS month, "
    "CAST(date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id)) AS DATE) AS cohort_month "
    "FROM orders_enriched WHERE customer_unique_id IS NOT NULL)) GROUP BY 1, 2",
)
ORACLE_SQL["order_value_reconciliation"] = with_ctes(
    ["stg_orders", "order_item_rollup", "order_payment_rollup"],
    "SELECT * FROM (SELECT coalesce(o.order_id, i.order_id, p.order_id) AS order_id, "
    "o.order_id IS NOT NULL AS in_orders, o.order_status, "
    "CAST(i.items_price + i.freight_value AS DECIMAL(22,2)) AS items_value, "
    "CAST(p.total_payment_value AS DECIMAL(22,2)) AS payments_value, "
    "CAST(coalesce(p.total_payment_value, 0) - coalesce(i.items_price + i.freight_value, 0) AS DECIMAL(22,2)) "
    "AS difference FROM stg_orders o FULL JOIN order_item_rollup i ON o.order_id = i.order_id "
    "FULL JOIN order_payment_rollup p ON coalesce(o.order_id, i.order_id) = p.order_id) "
    "WHERE NOT in_orders OR items_value IS NULL OR payments_value IS NULL OR difference <> 0",
)


def _located_sql(table: str) -> str:
    return (
        f"(SELECT s.*, g.latitude, g.longitude FROM {table} s LEFT JOIN dim_geography g ON "
        "g.zip_code_prefix = repeat('0', CAST(greatest(0, 5 - length(s.zip_code_prefix)) AS INTEGER)) "
        "|| s.zip_code_prefix)"
    )


ORACLE_SQL["shipping_lane_performance"] = with_ctes(
    ["stg_order_items", "orders_enriched", "stg_customers", "stg_sellers", "dim_geography"],
    "SELECT s.state AS seller_state, c.state AS customer_state, CAST(count(*) AS BIGINT) AS parcels, "
    # Half the straight line between two points of the unit sphere is the sine of half their angle.
    "avg(CASE WHEN s.latitude = c.latitude AND s.longitude = c.longitude THEN 0 ELSE 6371 * 2 * asin(sqrt("
    "pow(cos(radians(s.latitude)) * cos(radians(s.longitude)) - cos(radians(c.latitude)) * cos(radians(c.longitude)), 2) + "
    "pow(cos(radians(s.latitude)) * sin(radians(s.longitude)) - cos(radians(c.latitude)) * sin(radians(c.longitude)), 2) + "
    "pow(sin(radians(s.latitude)) - sin(radians(c.latitude)), 2)) / 2) END) AS avg_distance_km, "
    "avg(CAST(p.freight AS DOUBLE)) AS avg_freight_value, avg(o.delivery_days) AS avg_delivery_days "
    "FROM (SELECT order_id, seller_id, sum(freight_value) AS freight FROM stg_order_items GROUP BY 1, 2) p "
    "JOIN orders_enriched o ON p.order_id = o.order_id "
    f"JOIN {_located_sql('stg_customers')} c ON o.customer_id = c.customer_id "
    f"JOIN {_located_sql('stg_sellers')} s ON p.seller_id = s.seller_id GROUP BY 1, 2",
)


def _graded_sql(name: str, table: str, condition: str, breaks: str, warn: int | None, error: int | None) -> str:
    status = "".join(
        f"WHEN failures > {above} THEN '{grade}' "
        for grade, above in (("error", error), ("warn", warn))
        if above is not None
    )
    return (
        f"SELECT '{name}' AS check_name, checked_rows, failures, CASE {status}ELSE 'pass' END AS status FROM "
        f"(SELECT CAST(count(*) AS BIGINT) AS checked_rows, CAST(count(*) FILTER (WHERE {breaks}) AS BIGINT) "
        f"AS failures FROM {table} WHERE {condition})"
    )


ORACLE_SQL["graded_checks"] = with_ctes(
    ["stg_orders", "fct_orders", "fct_payments"],
    _union(
        [
            _graded_sql("delivered_without_date", "stg_orders", "order_status = 'delivered'",
                        "delivered_to_customer_at IS NULL", 0, 20),
            _graded_sql("delivered_without_payment", "fct_orders", "order_status = 'delivered'",
                        "total_payment_value IS NULL", 0, 20),
            _graded_sql("delivery_days_range", "fct_orders", "delivery_days IS NOT NULL",
                        "delivery_days < 0 OR delivery_days > 365", None, 0),
            _graded_sql("card_instalments", "fct_payments", "payment_type = 'credit_card'",
                        "payment_installments IS NULL OR payment_installments < 1", 0, None),
        ]
    ),
)
ORACLE_SQL["dashboard_refresh"] = _union(
    [
        f"SELECT '{card}' AS card, CAST({label} AS VARCHAR) AS label, CAST({value} AS DECIMAL(24,4)) AS value "
        f"FROM ({ORACLE_SQL[report]})"
        for card, report, label, value in (
            ("orders", "total_orders", "NULL", "orders"),
            ("gmv", "total_gmv", "NULL", "gmv"),
            ("monthly", "monthly_gmv", "month", "gmv"),
            ("state", "top_states", "customer_state", "orders"),
            ("review", "delivery_by_review_score", "review_score", "avg_delivery_days"),
            ("category", "top_categories", "product_category", "revenue"),
            ("fxrate", "monthly_fx_average", "month", "brl_per_usd"),
        )
    ]
)

# Rates of all counting answers, the latest answer of each date first.
_ANSWERED_RATES = """
SELECT CAST(d AS DATE) AS rate_date, CAST(arg_max(r, (fetched_at, response_id)) AS DECIMAL(12,6)) AS brl_per_usd
FROM (
  SELECT body ->> '$.date' AS d, body ->> '$.rates.BRL' AS r, fetched_at, response_id
  FROM fx_responses WHERE endpoint = 'daily' AND status_code = 200
  UNION ALL
  SELECT d, json_extract_string(body, '$.rates."' || d || '".BRL'), fetched_at, response_id
  FROM (SELECT *, unnest(json_keys(body, '$.rates')) AS d FROM fx_responses
        WHERE endpoint = 'range' AND status_code = 200))
WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY 1"""
ORACLE_SQL["usd_restatement"] = with_ctes(
    ["fct_orders", "stg_fx_rates", "dim_dates"],
    "SELECT f.order_id, f.order_date, f.total_payment_value, f.brl_per_usd AS old_brl_per_usd, "
    "n.brl_per_usd AS new_brl_per_usd, f.total_payment_value_usd AS old_value_usd, "
    f"CAST({_usd('f.total_payment_value', 'n.brl_per_usd')} AS DECIMAL(22,2)) AS new_value_usd "
    "FROM fct_orders f LEFT JOIN (SELECT d.date_day, r.brl_per_usd FROM dim_dates d ASOF JOIN ("
    f"WITH answered AS ({_ANSWERED_RATES}) SELECT * FROM answered UNION ALL "
    "SELECT rate_date, brl_per_usd FROM stg_fx_rates WHERE rate_date NOT IN (SELECT rate_date FROM answered)"
    ") r ON d.date_day >= r.rate_date) n ON f.order_date = n.date_day "
    "WHERE f.brl_per_usd IS DISTINCT FROM n.brl_per_usd",
)
ORACLE_SQL["warehouse_backfill"] = with_ctes(
    ["fct_orders", "fct_order_items"],
    "SELECT CAST(d AS DATE) AS load_date, CAST(coalesce(o.n, 0) AS BIGINT) AS raw_orders, "
    "(SELECT CAST(count(*) AS BIGINT) FROM order_lines l JOIN fct_orders f ON l.order_id = f.order_id "
    "WHERE f.order_date = CAST(d AS DATE)) AS raw_lines, "
    "CAST(coalesce(o.n, 0) AS BIGINT) AS fact_orders, CAST(coalesce(i.n, 0) AS BIGINT) AS fact_lines, "
    "CAST(coalesce(i.value, 0) AS DECIMAL(22,2)) AS gross_item_value, "
    "CAST(coalesce(o.value, 0) AS DECIMAL(22,2)) AS total_payment_value "
    "FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2017-04-01', INTERVAL 1 DAY) t(d) "
    "LEFT JOIN (SELECT order_date, count(*) AS n, sum(total_payment_value) AS value FROM fct_orders GROUP BY 1) o "
    "ON o.order_date = CAST(d AS DATE) "
    "LEFT JOIN (SELECT order_date, count(*) AS n, sum(gross_item_value) AS value FROM fct_order_items GROUP BY 1) i "
    "ON i.order_date = CAST(d AS DATE)",
)

ORACLE_SQL["seller_rating_at_purchase"] = with_ctes(
    ["stg_order_items", "stg_orders", "stg_reviews"],
    "SELECT s.order_id, s.seller_id, s.purchased_at, CAST(count(r.review_score) AS BIGINT) AS reviews_before, "
    "avg(r.review_score) AS rating_before FROM (SELECT DISTINCT i.order_id, i.seller_id, o.purchased_at "
    "FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id) s "
    "LEFT JOIN (SELECT DISTINCT i.seller_id, v.review_id, v.order_id, v.review_score, v.review_answered_at "
    "FROM stg_reviews v JOIN stg_order_items i ON v.order_id = i.order_id) r "
    "ON r.seller_id = s.seller_id AND r.review_answered_at < s.purchased_at GROUP BY 1, 2, 3",
)
ORACLE_SQL["order_backlog_daily"] = """
WITH days AS (SELECT CAST(unnest(generate_series(date_trunc('day', min(extracted_at)),
    date_trunc('day', max(extracted_at)), INTERVAL 1 DAY)) AS DATE) AS day FROM shop_orders),
held AS (SELECT d.day, o.order_id, arg_max(o.order_status, o.extracted_at) AS s
  FROM days d JOIN shop_orders o ON o.extracted_at < d.day + INTERVAL 1 DAY GROUP BY 1, 2),
moved AS (SELECT n.day, n.s, b.s AS before FROM held n LEFT JOIN held b ON n.order_id = b.order_id AND n.day = b.day + 1)
SELECT day, order_status, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(e) AS BIGINT) AS entered,
  CAST(sum(d) AS BIGINT) AS departed
FROM (SELECT day, s AS order_status, 1 AS o, CAST(before IS DISTINCT FROM s AS INT) AS e, 0 AS d FROM moved
  UNION ALL SELECT day, before, 0, 0, 1 FROM moved WHERE before <> s) GROUP BY 1, 2"""
ORACLE_SQL["products_bought_together"] = with_ctes(
    ["stg_order_items"],
    "SELECT * FROM (WITH b AS (SELECT DISTINCT order_id, product_id FROM stg_order_items), "
    "n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1) "
    "SELECT p.*, CAST(x.n AS BIGINT) AS baskets_a, CAST(y.n AS BIGINT) AS baskets_b, "
    "baskets_together * (SELECT count(DISTINCT order_id) FROM b) / (x.n * y.n) AS lift FROM ("
    "SELECT l.product_id AS product_a, r.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets_together "
    "FROM b l JOIN b r ON l.order_id = r.order_id AND l.product_id < r.product_id GROUP BY 1, 2) p "
    "JOIN n x ON product_a = x.product_id JOIN n y ON product_b = y.product_id)",
)
ORACLE_SQL["customer_value_scores"] = with_ctes(
    ["orders_enriched", "order_payment_rollup"],
    "SELECT *, "
    + ", ".join(
        f"CAST(1 + 5 * (rank() OVER (ORDER BY {value} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {name}"
        for name, value in (
            ("recency_score", "last_purchased_at"),
            ("frequency_score", "orders"),
            ("value_score", "total_payment_value"),
        )
    )
    + " FROM (SELECT customer_unique_id, max(purchased_at) AS last_purchased_at, CAST(count(*) AS BIGINT) AS orders, "
    "CAST(coalesce(sum(total_payment_value), 0) AS DECIMAL(22,2)) AS total_payment_value "
    "FROM orders_enriched o LEFT JOIN order_payment_rollup p ON o.order_id = p.order_id "
    "WHERE customer_unique_id IS NOT NULL GROUP BY 1)",
)
ORACLE_SQL["city_names"] = """
WITH places AS (SELECT customer_state AS state, customer_city AS city FROM shop_customers
  UNION ALL SELECT seller_state, seller_city FROM shop_sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geo_points),
tidied AS (SELECT *, upper(state) AS city_state,
  trim(regexp_replace(lower(split_part(city, '/', 1)), ' +', ' ', 'g'), ' ') AS tidy FROM places),
named AS (SELECT city_state, strip_accents(tidy) AS plain, tidy,
  row_number() OVER (PARTITION BY city_state, strip_accents(tidy) ORDER BY count(*) DESC, tidy) AS place
  FROM tidied GROUP BY 1, 2, 3)
SELECT t.state, t.city, t.city_state, n.tidy AS city_name, CAST(count(*) AS BIGINT) AS row_count
FROM tidied t JOIN named n ON n.place = 1 AND t.city_state = n.city_state AND strip_accents(t.tidy) = n.plain
GROUP BY 1, 2, 3, 4"""
ORACLE_SQL["quarantine_load"] = QUARANTINE_SQL
