"""Connected components by graph contraction.

Each node merges into its lowest-priority neighbour. With random priorities, this shrinks any graph
by a constant fraction per iteration on average (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Iteration continues until no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.sources.scratch import Scratch, pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for nodes connected to another by undirected ``edges`` (a, b).

    The label is the smallest node ID in the component.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        remaining = scratch.pin(_normalise_edges(edges))
        if not remaining.rows:
            return pin(remaining.frame.toDF("node", "label")).frame
        mappings = []
        while remaining.rows:
            mappings.append(
                scratch.pin(_merge_targets(remaining.frame, turn=len(mappings))).frame
            )
            remaining = scratch.pin(
                _normalise_edges(_relabel_edges(remaining.frame, mappings[-1]))
            )

        roots = mappings.pop().toDF("node", "root")
        for mapping in reversed(mappings):
            joined = mapping.join(roots.toDF("target", "root"), "target", "left")
            roots = joined.select("node", F.coalesce("root", "target").alias("root"))
        roots = scratch.pin(roots).frame
        labels = scratch.pin(
            roots.groupBy("root").agg(F.min("node").alias("label"))
        ).frame
        return pin(roots.join(labels, "root").drop("root")).frame


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, turn: int) -> DataFrame:
    def rank_key(endpoint: str):
        # Edges often point to a component's smallest node. Ranking by node ID contracts such a
        # star graph in one iteration.
        priority = F.xxhash64(F.lit(turn), endpoint) if turn % 3 == 2 else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_key("a"), rank_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.withColumn(endpoint, F.col("target")).drop("target")
    return edges
