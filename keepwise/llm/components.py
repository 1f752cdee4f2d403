"""Connected components of a graph that is held in tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.columns import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``: long) to the smallest node it can reach: (``node``, ``root``).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours.  Edges never
    grow in number, and the rounds grow with the logarithm of a component's
    size.  A hub's neighbours are never gathered: its smallest neighbour comes
    from a combined minimum, and the join back to it may be split.  Null ends
    and loops are ignored.
    """
    ends = edges.dropna().select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    graph = store(ends.where("a <> b").distinct())
    before = None
    while (state := _state(graph)) != before:
        before = state
        both = graph.union(graph.select("b", "a"))
        least = store(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        raised = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        raised = store(raised.distinct())
        least = store(raised.groupBy("a").agg(F.min("b").alias("m")))
        lowered = raised.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        graph = store(lowered.union(least.select("a", F.col("m").alias("b"))).distinct())
    roots = graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(graph.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(graph: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(graph.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
