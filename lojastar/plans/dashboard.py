"""The dashboard's seven cards, answered from published marts alone.

``PublishedMarts`` opens the marts that readers get from a folder of releases; every
report that takes marts can read them from there instead of rebuilding them from
raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojastar.operators.releases import Releases
from lojastar.plans import reports
from lojastar.plans.marts import Warehouse

#: Card name, the report behind it, the mart it reads, its label and its value.
CARDS = (
    ("orders", reports.total_orders, "fct_orders", None, "orders"),
    ("gmv", reports.total_gmv, "fct_orders", None, "gmv"),
    ("monthly", reports.monthly_gmv, "fct_orders", "month", "gmv"),
    ("state", reports.top_states, "fct_orders", "customer_state", "orders"),
    ("review", reports.delivery_by_review_score, "fct_orders", "review_score", "avg_delivery_days"),
    ("category", reports.top_categories, "fct_order_items", "product_category", "revenue"),
    ("fxrate", reports.monthly_fx_average, "dim_fx_rates", "month", "brl_per_usd"),
)
CARD_MARTS = ("fct_orders", "fct_order_items", "dim_fx_rates")


class PublishedMarts:
    """The marts of the current release in a folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.releases = Releases(spark, folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in Warehouse.MARTS:
            raise AttributeError(name)
        return self.releases.read(name)


def cards(marts) -> DataFrame:
    """All cards in one table: card, label (NULL for a single figure) and value."""

    def text(label: str | None) -> Column:
        return (F.lit(None) if label is None else F.col(label)).cast("string")

    answers = [
        report(getattr(marts, mart)).select(
            F.lit(card).alias("card"),
            text(label).alias("label"),
            F.col(value).cast("decimal(24,4)").alias("value"),
        )
        for card, report, mart, label, value in CARDS
    ]
    return reduce(DataFrame.unionByName, answers)
