"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.storage import saved


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Rows (x, y) with ``least``, the smallest y of each x; counted before the shuffle, then joined."""
    return pairs.join(pairs.groupBy("x").agg(F.min("y").alias("least")), "x")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for all nodes with a link to another.

    ``links`` holds node pairs as columns ``a`` and ``b`` (longs) in any order;
    repeated pairs and links from a node to itself change nothing.  Each round
    first hangs every larger neighbour of a node onto the node's smallest
    neighbour, then every node and its smaller neighbours onto the smallest of
    them, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain.  Rounds are saved in shared storage.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct(),
                  "components")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == before:
            return edges.select(F.col("x").alias("node"), F.col("y").alias("root"))
        before = seen
        both = edges.union(edges.select("y", "x").toDF("x", "y"))
        larger = (_with_least_neighbour(both).where("y > x")
                  .select(F.col("y").alias("x"), F.least("x", "least").alias("y")).distinct())
        hung = _with_least_neighbour(larger)
        edges = saved(hung.select(F.explode(F.array(F.struct("x", F.col("least").alias("y")),
                                                    F.struct(F.col("y").alias("x"), F.col("least").alias("y")))).alias("e"))
                      .select("e.*").where("x != y").distinct(), "components")
