"""Analyses beyond the dashboard: what sellers, buyers and orders looked like over time.

Each is a function from staged tables or marts to a result with one row for each
seller, person, product pair, city spelling or day.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.functions.temporal import ntz_literal, seconds_between
from lojastar.operators.asof import asof_join, running_totals

SCORES = 5
EPOCH = dt.datetime(1970, 1, 1)


def seller_rating_at_purchase(stg_items: DataFrame, stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Per order and seller, the seller's reviews answered before the purchase: their number and mean score.

    A review counts for every seller of its order, once. Later reviews never
    change a row, so the result shows what buyers could know.
    """
    sold = stg_items.select("order_id", "seller_id").distinct()
    scores = stg_reviews.where(F.col("review_score").isNotNull()).select(
        "order_id",
        "review_answered_at",
        F.lit(1).cast("bigint").alias("reviews"),
        F.col("review_score").cast("bigint").alias("score"),
    )
    totals = running_totals(sold.join(scores, "order_id"), ["seller_id"], "review_answered_at", ["reviews", "score"])
    bought = sold.join(stg_orders.select("order_id", "purchased_at"), "order_id")
    rated = asof_join(
        bought, totals, ["seller_id"], "purchased_at", "review_answered_at", ["reviews", "score"], ties=False
    )
    return rated.select(
        "order_id",
        "seller_id",
        "purchased_at",
        F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews_before"),
        (F.col("score") / F.col("reviews")).cast("double").alias("rating_before"),
    )


def order_backlog_daily(shop_orders: DataFrame) -> DataFrame:
    """Per day and status, the orders in it at the end of the day, and those that entered and left it.

    A sweep over changes: an order adds one to its new status and takes one off its
    old status on the day it changes; running sums of these give the orders of each
    day. Only days on which an order changes are ever expanded, never its whole life.
    """
    day = F.to_date("extracted_at")
    ends = shop_orders.groupBy("order_id", day.alias("day")).agg(F.max_by("order_status", "extracted_at").alias("status"))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    changes = ends.withColumn("before", before).where(~F.col("status").eqNullSafe(F.col("before")))
    moves = changes.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.col("status").alias("status"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
                F.struct(F.col("before").alias("status"), F.lit(0).alias("entered"), F.lit(1).alias("departed")),
            )
        ).alias("move"),
    )
    moved = (
        moves.where("move.status IS NOT NULL")
        .groupBy("day", F.col("move.status").alias("order_status"))
        .agg(F.sum("move.entered").alias("entered"), F.sum("move.departed").alias("departed"))
    )
    # One row for each status and calendar day.
    span = shop_orders.agg(F.explode(F.sequence(F.min(day), F.max(day))).alias("day"))
    calendar = moved.select("order_status").distinct().join(F.broadcast(span))
    so_far = Window.partitionBy("order_status").orderBy("day")
    return (
        calendar.join(moved, ["day", "order_status"], "left")
        .fillna(0, ["entered", "departed"])
        .withColumn("orders", F.sum(F.col("entered") - F.col("departed")).over(so_far))
        .where("orders > 0 OR entered > 0 OR departed > 0")
        .select("day", "order_status", "orders", "entered", "departed")
    )


def products_bought_together(stg_items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with the lift of one over chance.

    A basket is the set of an order's products.
    """
    baskets = stg_items.select("order_id", "product_id").distinct()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    together = pairs.agg(F.count(F.lit(1)).alias("baskets_together"))
    for x in "ab":
        own = held.select(F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"baskets_{x}"))
        together = together.join(own, f"product_{x}")
    total = baskets.agg(F.count_distinct("order_id")).scalar().cast("double")
    lift = F.col("baskets_together") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def order_statistics(rows: DataFrame, column: str, places: Sequence[int]) -> list:
    """The values at some places, from 0, of a column in ascending order.

    Spark sorts the column over all tasks; only the row count of each task and
    the asked values reach the driver.
    """
    placed = rows.select(column).orderBy(column).withColumn("id", F.monotonically_increasing_id()).persist()
    try:
        counts = placed.groupBy(F.shiftright("id", 33).alias("task")).count().orderBy("task").collect()
        ids, done = {}, 0
        for task, count in counts:
            ids |= {place: (task << 33) + place - done for place in places if done <= place < done + count}
            done += count
        found = {row.id: row[column] for row in placed.where(F.col("id").isin(list(ids.values()))).collect()}
        return [found[ids[place]] for place in places]
    finally:
        placed.unpersist()


def customer_value_scores(orders_enriched: DataFrame, payment_rollup: DataFrame) -> DataFrame:
    """Every person scored from 1 to 5 by latest purchase, number of orders and money spent.

    A score tells how many fifths of all persons have a smaller value, so equal
    values share it.
    """
    people = (
        orders_enriched.where(F.col("customer_unique_id").isNotNull())
        .join(payment_rollup.select("order_id", "total_payment_value"), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchased_at").alias("last_purchased_at"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_payment_value"), F.lit(0)).cast("decimal(22,2)").alias("total_payment_value"),
        )
        # Seconds, with persons without any purchase time first.
        .withColumn("second", F.coalesce(seconds_between(ntz_literal(EPOCH), "last_purchased_at"), F.lit(-(2**62))))
        .persist()
    )
    persons = people.count()

    def score(column: str) -> Column:
        # At least k fifths are smaller than a value above the one that ends the k-th fifth.
        places = [-(-k * persons // SCORES) - 1 for k in range(1, SCORES)] if persons else []
        bounds = order_statistics(people, column, places)
        kind = people.schema[column].dataType
        above = [(F.col(column) > F.lit(bound).cast(kind)).cast("int") for bound in bounds]
        return sum(above, F.lit(1))

    names = {"recency_score": "second", "frequency_score": "orders", "value_score": "total_payment_value"}
    return people.withColumns({name: score(column) for name, column in names.items()}).drop("second")


def accents() -> tuple[str, str]:
    """All letters with accents, and the same letters without."""
    pairs = [(chr(i), unicodedata.normalize("NFD", chr(i))) for i in range(0xC0, 0x2000)]
    marked = [(c, d[0]) for c, d in pairs if len(d) > 1 and all(map(unicodedata.combining, d[1:]))]
    return "".join(c for c, _ in marked), "".join(d for _, d in marked)


def city_names(places: DataFrame) -> DataFrame:
    """Every spelling of a city with the one name that most rows of the city use.

    ``places`` has state and city as written, one row for each use. Spellings
    agree if they differ only in case, accents, spaces or what follows a slash.
    """
    tidy = F.regexp_replace(F.lower(F.substring_index("city", "/", 1)), " +", " ")
    plain = F.regexp_replace(F.translate("tidy", *accents()), r"\p{M}", "")
    spelled = (
        places.groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("city_state", F.upper("state"))
        .withColumn("tidy", F.trim(tidy))
        .withColumn("plain", plain)
    )
    names = (
        spelled.groupBy("city_state", "plain", "tidy")
        .agg(F.sum("row_count").alias("n"))
        .groupBy("city_state", "plain")
        .agg(F.min(F.struct(-F.col("n"), "tidy")).alias("most"))
        .select("city_state", "plain", F.col("most.tidy").alias("city_name"))
    )
    return spelled.join(names, ["city_state", "plain"]).select("state", "city", "city_state", "city_name", "row_count")
