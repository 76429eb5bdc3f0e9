"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliodex.llm.common import store


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Each round points every larger neighbour of a node, then every smaller
    one, to the smallest node in sight, until all nodes of a component point
    to the same one.  The number of rounds grows with the logarithm of a
    component's size.  Edges are written to shared storage after each round.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, larger=True)
        edges = store(_star(edges, larger=False), "edges")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges from each node's larger (or smaller) neighbours, and itself, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    seen = edges.join(smallest, "a")
    if larger:
        seen = seen.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return seen.union(smallest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
    return seen.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).where("a <> b").distinct()
