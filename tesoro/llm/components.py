"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.llm.stored import stored


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node itself.

    With ``both_ways`` this moves the larger neighbours (large star), else the
    smaller ones and the node (small star). The least neighbours are stored before they
    are joined to the links, so that Spark can split the links of a node that has very many.
    """
    ways = links.union(links.select("b", "a")) if both_ways else links
    least = stored(ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    moved = ways.join(least, "a")
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``): ``node`` and ``component``, the least node it reaches.

    Large and small stars alternate until every node points at its component.
    The number of turns grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(_to_least(_to_least(links, True), False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct()
    )
