"""Per-order rollups of lines, payments and reviews.

Each is a grouped aggregate on ``order_id``: Spark computes a partial
aggregate in every partition and shuffles only one row per order and
partition, so an order with very many lines costs one row per partition in
the shuffle.  Aggregating before joining also keeps joins from fanning out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_rollup(stg_items: DataFrame) -> DataFrame:
    """Per order: number of lines, exact sums of price and freight."""
    return stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("freight_value"),
    )


def order_payment_rollup(stg_payments: DataFrame) -> DataFrame:
    """Per order: exact total paid and number of payments."""
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def order_review_rollup(stg_reviews: DataFrame) -> DataFrame:
    """Per reviewed order: the highest non-NULL score (not the latest review)."""
    return stg_reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))
