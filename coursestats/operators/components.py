"""Connected components of a graph given as a table of links.

Every node first points at its smallest neighbour, pointers are followed to
their ends by doubling, and the links are then redrawn between those ends.
Doubling takes about log2(n) steps on a chain of n nodes and redrawing leaves
far fewer links each time, so long chains and large stars both settle in a few
rounds.  The loop stops when no link is left, never earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.workspace import stored


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """``pointers`` (node, target) with each target replaced by the end of its chain."""
    while True:
        ends = pointers.select(F.col("node").alias("via"), F.col("target").alias("end"))
        pointers = stored(
            pointers.join(ends, F.col("target") == F.col("via"))
            .select("node", F.col("end").alias("target"),
                    (F.col("end") != F.col("target")).alias("moved")))
        moving = not pointers.where("moved").isEmpty()
        pointers = pointers.drop("moved")
        if not moving:
            return pointers


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is the smallest node reachable.

    Links with a NULL end and links of a node to itself are ignored; repeated
    links do no harm.  An empty table gives an empty result.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    links = stored(ends.union(ends.select("b", "a")).distinct())
    members = None
    while not links.isEmpty():
        pointers = _follow_pointers(stored(
            links.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("nearest"))
            .select("node", F.least("node", "nearest").alias("target"))))
        if members is None:
            members = pointers.select("node", F.col("target").alias("component"))
        else:
            moves = pointers.select(F.col("node").alias("component"), "target")
            members = stored(
                members.join(moves, "component", "left")
                .select("node", F.coalesce("target", "component").alias("component")))
        of_a = pointers.select(F.col("node").alias("a"), F.col("target").alias("root_a"))
        of_b = pointers.select(F.col("node").alias("b"), F.col("target").alias("root_b"))
        links = stored(
            links.join(of_a, "a").join(of_b, "b")
            .where("root_a != root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
