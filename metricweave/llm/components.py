"""Connected components of links between nodes, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it is connected with, for every node of links (a, b).

    Each round hangs all larger neighbours of a node on its smallest one, then does the same for
    the smaller ones. Rounds grow with the logarithm of the longest chain, and the number of links
    never grows. Nulls link nothing.
    """
    links = links.select("a", "b").where("a <> b")
    links = reliable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low")).select("at", F.least("at", "low").alias("low"))
        larger = both.join(lowest, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = reliable(smaller.where("a <> b").union(lowest.select("at", "low")).distinct())
    roots = links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return roots.union(links.select("b", "b").distinct())
