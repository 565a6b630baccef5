"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has an edge.

    ``edges`` has two columns of one ordered type. Only each node's edge to its
    smallest neighbour goes through the rounds. All edges are then read once more for those that join
    the components found, so a dense graph takes little more than its number of nodes.
    """
    a, b = edges.columns
    links = checkpointed(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    found = _components_by_rounds(nearest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    of_a, of_b = (found.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    apart = links.join(of_a, "a").join(of_b, "b").where("of_a <> of_b").select("of_a", "of_b").distinct()
    apart = checkpointed(apart)
    if apart.isEmpty():
        return found
    joined = connected_components(apart).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return found.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component"))


def _components_by_rounds(links: DataFrame) -> DataFrame:
    """Components of distinct edges (a, b) with a > b.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node nearby, until nothing changes. Minima combine before the
    shuffle, so a node with very many edges is no heavier than others.
    """
    links, state = checkpointed(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(inner.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
