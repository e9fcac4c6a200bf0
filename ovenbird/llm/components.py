"""Connected components of a graph whose links and nodes stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbird.llm.storage import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(_least_neighbour(links), "a")
    moved = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(joined.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for each node with a smaller one.

    Nodes are longs. Nodes that are the smallest of their component, or have no links, are
    left out. Each pass links every node to the least neighbour of its neighbours (large-star
    and small-star steps), so the number of passes grows with the logarithm of the longest
    chain; a pass only groups and joins, with partial aggregation before each shuffle, and
    Spark can split the join for a node with very many links.
    """
    x, y = F.col(a), F.col(b)
    links = stored(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        links = stored(_small_star(_large_star(links)))
