"""Connected components of a graph of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import staged


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang every node's neighbours on the smallest id among them.

    With ``both_ways`` larger neighbours move to it, else the smaller ones and
    the node itself.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that Spark sees two plain sides and can split a hub's edges among tasks.
    lowest = staged(pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
    moved = pairs.join(lowest, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): ``node``, ``component``.

    A component is named by its smallest id.  The edges are rewritten until
    each node hangs on that id alone, which takes a number of rounds that grows
    with the logarithm of the graph; a hub with many edges is split by Spark's
    skew join.  Edges from a node to itself give it a component of its own.
    """
    nodes = staged(edges.distinct(), "edges")
    now, before = nodes.where("a != b"), None
    while True:
        now = staged(_towards_smallest(_towards_smallest(now, True), False), "edges")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    hung = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hung.select(F.col("component").alias("node"), "component").distinct()
    alone = nodes.where("a = b").select(F.col("a").alias("node")).join(
        hung.union(roots), "node", "left_anti").select("node", F.col("node").alias("component"))
    return hung.union(roots).union(alone)
