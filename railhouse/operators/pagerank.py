"""Weighted PageRank for a fixed number of iterations.

Each iteration is one join and one aggregation. Rank that does not flow along an edge (teleportation
and the scores of dangling nodes) is redistributed uniformly. That amount is a single scalar, derived
from a sum collected while the iteration is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.sources.scratch import Scratch, pin


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return ``node`` and ``score`` for every endpoint of ``edges`` (node, successor, weight).

    Scores start uniform and sum to 1. Endpoints must not be null. ``edges`` is read more than once.
    """
    endpoints = edges.select("node", "weight").union(
        edges.select("successor", F.lit(0))
    )
    with Scratch(edges.sparkSession, "pagerank") as scratch:
        nodes = scratch.pin(
            endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
        )
        transitions = scratch.pin(_build_transitions(edges, nodes.frame, damping)).frame
        uniform_score = 1 / max(nodes.rows, 1)
        scores = nodes.frame.select("node", F.lit(uniform_score).alias("score"))
        for _ in range(iterations):
            inbound = scores.join(transitions, "node").groupBy("successor")
            received = inbound.agg(F.sum(F.col("score") * F.col("share"))).toDF(
                "node", "score"
            )
            received = scratch.pin(received, total=F.sum("score"))
            redistributed = (1 - (received.figures["total"] or 0)) * uniform_score
            scores = received.frame.withColumn("score", F.col("score") + redistributed)
        return pin(scores).frame


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the ``share`` of its score that each node contributes to each ``successor``.

    Zero-weight self-loops keep nodes with no incoming edges in the result.
    """
    transitions = edges.join(nodes, "node").select(
        "node",
        "successor",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    return transitions.union(nodes.select("node", "node", F.lit(0.0)))
