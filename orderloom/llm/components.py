"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import discard, materialize


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node beside it; ``upwards`` looks at larger neighbours too."""
    ends = edges.select("a", "b")
    if upwards:
        ends = ends.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = ends.join(smallest, "a")
    moved = near.where("b > a" if upwards else "b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upwards:
        moved = moved.union(smallest)
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is connected with.

    Returns (node, root) for all nodes but the roots themselves.  Larger and
    smaller neighbours are linked to the smallest one in turn until every edge
    leads to a root.  Each turn only aggregates and joins, so a node with very
    many neighbours is no single task's work, and each turn is written out.
    """
    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a > b").distinct(), "edges")
    while True:
        # Finished when every node has one edge and no root has a smaller neighbour.
        parents = now.groupBy("a").count()
        if (parents.where("count > 1").isEmpty()
                and now.join(parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        after = materialize(_to_smallest(_to_smallest(now, True), False), "edges")
        discard(now)
        now = after
