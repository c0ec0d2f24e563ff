"""Shortest paths over edges with non-negative costs, using frontier-based relaxation.

Only nodes whose distance has just improved are joined to their edges, and an aggregation keeps the
best candidate per node. Iteration continues until no distance improves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.sources.scratch import Scratch, pin

# Number of hops the frontier advances before the full distance table is materialised again.
_EDGES_PER_PASS = 4


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``hops`` for every node reachable from ``sources`` (node).

    An edge is (node, successor, cost), with an integer cost. ``hops`` is the minimum edge count
    among the lowest-cost paths.
    """
    zero = F.lit(0).cast("long")
    with Scratch(edges.sparkSession, "paths") as scratch:
        graph = scratch.pin(edges).frame
        distances = sources.select("node").distinct()
        distances = distances.withColumns(
            {"distance": zero, "hops": zero, "improved": F.lit(True)}
        )
        while True:
            best = scratch.pin(distances, improved=F.count_if("improved"))
            if not best.figures["improved"]:
                return pin(best.frame.drop("improved")).frame
            frontier = best.frame.filter("improved")
            distances = best.frame.withColumn("improved", F.lit(False))
            for _ in range(_EDGES_PER_PASS):
                frontier = _shortest_per_node(_expand_frontier(frontier, graph))
                distances = distances.union(frontier)
            distances = _shortest_per_node(distances)


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    return frontier.join(edges, "node").select(
        F.col("successor").alias("node"),
        (F.col("distance") + F.col("cost")).alias("distance"),
        (F.col("hops") + 1).alias("hops"),
        "improved",
    )


def _shortest_per_node(paths: DataFrame) -> DataFrame:
    shortest = F.min(F.struct("distance", "hops", "improved"))
    return paths.groupBy("node").agg(shortest.alias("best")).select("node", "best.*")
