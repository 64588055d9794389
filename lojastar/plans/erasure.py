"""Erase persons on request from the stored raw tables and marts.

Their accounts and their entries in the customer dimension go, and so do the comments of
reviews on their orders. The orders stay, as orders without a customer, so sales totals
do not change. Older releases would still hold what is to be erased, so none is kept.

The raw tables change last. Until then they tell which orders belong to a person, so an
erasure that stopped at any point is simply run again.

What is to be erased is looked up once. Rows that surely stay as they are go to the new
release without a shuffle, so only what may change is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.functions.keys import surrogate_key
from lojastar.operators.key_filter import are_not_among, key_bits, may_be_among
from lojastar.operators.releases import Releases

REPORT_SCHEMA = "table_name string, rows_before bigint, deleted_rows bigint, changed_rows bigint"
COMMENTS = ("review_comment_title", "review_comment_message")


def erase_persons(raw: Releases, marts: Releases, orders: DataFrame, persons: DataFrame, run: str) -> DataFrame:
    """Make releases named ``run`` without ``persons``; return what was deleted and changed in each table.

    ``raw`` has customers and order_reviews, ``marts`` dim_customers and fct_orders; other
    tables there are taken over. ``orders`` gives the customer_id of each order_id, and
    ``persons`` the customer_unique_id of everyone to be erased.
    """
    persons = persons.select("customer_unique_id").where("customer_unique_id IS NOT NULL").distinct().persist()
    keys = persons.select(surrogate_key("customer_unique_id").alias("customer_key"))
    customers, reviews = raw.read("customers"), raw.read("order_reviews")
    accounts = customers.join(persons, "customer_unique_id", "left_semi")
    bought = orders.join(accounts, "customer_id", "left_semi")
    reviewed = reviews.join(bought, "order_id", "left_semi").select("review_id").distinct().persist()

    marked = {
        "customers": _marked(customers, persons),
        "order_reviews": _marked(reviews, reviewed),
        "dim_customers": _marked(marts.read("dim_customers"), persons),
        "fct_orders": _marked(marts.read("fct_orders"), keys),
    }
    nothing = F.lit(None).cast("string")
    report = [
        _counts("customers", marked["customers"], deleted="erased"),
        _counts("order_reviews", marked["order_reviews"], changed=f"erased AND coalesce({', '.join(COMMENTS)}) IS NOT NULL"),
        _counts("dim_customers", marked["dim_customers"], deleted="erased"),
        _counts("fct_orders", marked["fct_orders"], changed="erased"),
    ]
    new = {
        "customers": _without(marked["customers"]),
        "order_reviews": _blanked(marked["order_reviews"], {name: nothing for name in COMMENTS}),
        "dim_customers": _without(marked["dim_customers"]),
        "fct_orders": _blanked(
            marked["fct_orders"], {"customer_key": surrogate_key(nothing), "customer_state": nothing}
        ),
    }
    stores = ((marts, ("dim_customers", "fct_orders")), (raw, ("customers", "order_reviews")))
    for store, names in stores:
        store.write({name: new[name] for name in names})
    for store, names in stores:
        store.finish_alone(run, names)
    persons.unpersist()
    reviewed.unpersist()
    return raw.spark.createDataFrame(report, REPORT_SCHEMA)


def _marked(table: DataFrame, found: DataFrame) -> DataFrame:
    """The table with ``erased``, whether a row's key is among those found."""
    (key,) = found.columns
    bits, marks = key_bits(found, key), found.withColumn("erased", F.lit(True))
    looked_at = may_be_among(table, bits, key).join(marks, key, "left")
    looked_at = looked_at.select(*table.columns, F.col("erased").isNotNull().alias("erased"))
    return are_not_among(table, bits, key).withColumn("erased", F.lit(False)).union(looked_at)


def _without(marked: DataFrame) -> DataFrame:
    return marked.where(~F.col("erased")).drop("erased")


def _blanked(marked: DataFrame, values: dict[str, Column]) -> DataFrame:
    changed = {name: F.when(F.col("erased"), value).otherwise(F.col(name)) for name, value in values.items()}
    return marked.withColumns(changed).drop("erased")


def _counts(name: str, marked: DataFrame, deleted: str = "false", changed: str = "false") -> tuple:
    return (name, *marked.agg(F.count("*"), F.count_if(F.expr(deleted)), F.count_if(F.expr(changed))).first())
