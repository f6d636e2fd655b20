"""Connected components of links that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connect(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) of every node in ``links`` (two long columns), root being the smallest node it reaches.

    Alternates two rewrites until every component is a star. The rounds grow with the
    logarithm of the longest path. Nodes without a link to another node are left out.
    """
    a, b = links.columns
    links = work.keep(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        links = work.keep(_small_star(_large_star(links).distinct()).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
