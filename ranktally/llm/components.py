"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node reachable.

    Each round hooks every node to the neighbour with the smallest hash and
    then looks only at the edges between the clusters so made.  By hash, not by
    number, long chains of rising numbers shrink as fast as any other graph,
    and the rounds grow with the logarithm of the longest chain.  The
    clusterings are composed from the last to the first, and each cluster is
    named after its smallest node.  Loops are ignored and an empty table gives
    an empty one.  All rounds are stored tables.
    """
    hashed = lambda node: F.struct(F.xxhash64(node), F.col(node).alias("node"))
    edges = edges.where("a <> b").select("a", "b")
    rounds = []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least(hashed("a"), hashed("b")))["node"].alias("parent")))
        if hooks.isEmpty():
            break
        rounds.append(hooks)
        edges = materialize(
            edges.join(hooks.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    if not rounds:
        return hooks.select("node", F.col("parent").alias("component"))
    found = rounds[-1].select("node", F.col("parent").alias("component"))
    for hooks in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("parent"), "component")
        found = materialize(hooks.join(later, "parent", "left")
                            .select("node", F.coalesce("component", "parent").alias("component")))
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))
