"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links_down(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger node a to its smaller node b."""
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links a and b (bigint) lead to from it.

    Nodes without links are left out. Each round moves all larger neighbours of
    a node, then all smaller ones, to the smallest node near it, until every
    node links to the smallest of its component. Rounds grow with the logarithm
    of the longest chain; each is written to the checkpoint folder, and only
    its number of links and a checksum reach the driver.
    """
    links = links_down(links).checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not found[0] or found == state:
            return links.toDF("node", "component")
        state = found
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        larger = links_down(
            both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = links_down(
            larger.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest)
        ).checkpoint()
