"""Connected components by repeated contraction, with shuffles of the edges only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the end points of ``edges`` (columns ``a`` and ``b``).

    In each pass every node points to its smallest neighbour, if that is
    smaller than itself, and edges move to the nodes pointed to.  Node keys
    should be hashes: then a constant share of the nodes drops out in each
    pass, whatever the shape of the components.  Passes are cut by reliable
    checkpoints.  A null end point is ignored.
    """
    edges = edges.select("a", "b").where("a <> b")
    maps = []
    while not maps or not edges.isEmpty():
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        links = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("up")))
        maps.append(links)
        up_a = links.select(F.col("node").alias("a"), F.col("up").alias("up_a"))
        up_b = links.select(F.col("node").alias("b"), F.col("up").alias("up_b"))
        moved = edges.join(up_a, "a").join(up_b, "b").select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
        edges = materialize(moved.where("a <> b").distinct())
    found = maps[-1].withColumnRenamed("up", "component")
    for links in reversed(maps[:-1]):
        later = found.select(F.col("node").alias("up"), "component")
        found = links.join(later, "up", "left").select("node", F.coalesce("component", "up").alias("component"))
        found = materialize(found)
    return found
