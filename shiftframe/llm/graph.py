"""Connected components of a large graph, in a few rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.session import materialize


def _hang_on_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to its least neighbour (or itself).

    With ``upward`` only the larger neighbours move, else the smaller ones and
    the node.  The least neighbour is a minimum, which Spark combines before it
    shuffles; the join back deals even a node with very many neighbours out.
    """
    if upward:
        near = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = near.filter("other > node") if upward else near
    linked = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not upward:
        linked = linked.union(least.select("node", "least"))
    return linked.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for all nodes of ``edges`` but the roots.

    ``edges`` has two columns of one ordered type; null, repeated and looping
    edges do no harm.  Rounds of alternating star contractions end when nothing
    moves any more; their number grows with the logarithm of the longest path.
    """
    edges = materialize(edges.toDF("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        edges = materialize(_hang_on_least(_hang_on_least(edges, upward=True), upward=False))
        # An order-free digest of the edges tells whether the round changed any.
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.toDF("node", "root")
        state = found
