"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.llm.common import broadcast_up_to, saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``).

    Returns ``node`` and ``component`` for nodes with an edge to another node.
    In each round every node moves onto its neighbour with the lowest hash, if
    lower than its own; the graph of the nodes left over is a fraction of the
    last one, so the rounds grow with the logarithm of the longest path.
    """
    order = F.xxhash64
    left = saved(
        edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct(), "edges"
    )
    steps = []
    while not left.isEmpty():
        lowest = left.groupBy("a").agg(F.min(F.struct(order("b").alias("h"), F.col("b").alias("node"))).alias("low"))
        own = F.struct(order("a").alias("h"), F.col("a").alias("node"))
        moves = saved(lowest.select("a", F.least("low", own)["node"].alias("to")), "moves")
        steps.append(moves)
        small = broadcast_up_to(moves)
        left = saved(
            left.join(small, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(small, "a")
            .where("x != to")
            .select(F.col("x").alias("a"), F.col("to").alias("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for moves in steps[1:]:
        onward = broadcast_up_to(moves.withColumnRenamed("a", "root"))
        roots = roots.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    roots = saved(roots, "roots")
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return saved(roots.join(broadcast_up_to(saved(names, "components")), "root").select("node", "component"), "components")
