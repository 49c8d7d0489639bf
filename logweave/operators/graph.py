"""PageRank over the endpoint navigation graph.

Nodes are all endpoints of the valid records; edge ``src -> dst`` carries the
number of times a host's request for ``src`` was directly followed, within 30
minutes, by a request for a different ``dst``
(``logweave.operators.sessions.navigation_steps``).  The walk follows an edge
with probability proportional to its weight, teleports uniformly with
probability ``1 - damping``, and leaves a node without out-edges to a uniform
node.

The iteration is distributed: each step joins the rank vector with the edge
list and sums contributions per destination, so neither the graph nor the
rank vector ever passes through the driver.  Only two scalars per step (the
rank mass on dangling nodes and the largest relative change) come back to
decide the next step.  Each step's ranks are checkpointed to the shared
checkpoint folder so lineage stays one step long.

Spark's adaptive planning splits the partitions of a hub endpoint with many
edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.sessions import navigation_steps


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
) -> DataFrame:
    """Stationary ranks of ``nodes(node)`` under weighted ``edges(src, dst, weight)``.

    Stops when no rank changes by more than ``tol`` relative to its value;
    the ranks then sum to 1 up to rounding.
    """
    nodes = nodes.select(F.col("node")).distinct().checkpoint()
    edges = edges.select("src", "dst", "weight").checkpoint()
    return _pagerank(nodes, edges, damping, tol)


def _pagerank(nodes: DataFrame, edges: DataFrame, damping: float, tol: float) -> DataFrame:
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    probs = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
        .checkpoint()
    )
    has_out = probs.select(F.col("src").alias("node")).distinct().withColumn("__has_out", F.lit(True))
    ranks = (
        nodes.join(has_out, "node", "left")
        .select(
            "node",
            F.col("__has_out").isNull().alias("dangling"),
            F.lit(1.0 / n).alias("rank"),
        )
        .checkpoint()
    )
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    while True:
        contrib = (
            probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("__in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                (F.lit(base) + damping * F.coalesce(F.col("__in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("__old"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_mass"),
        ).first()
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] < tol:
            return ranks.select("node", "rank")


def endpoint_transition_rank(v: DataFrame, damping: float = 0.85, gap_seconds: int = 1800) -> DataFrame:
    """PageRank of every endpoint of ``v`` in its navigation graph."""
    v = v.select("line_id", "host", "ts", "endpoint").checkpoint()
    nodes = v.select(F.col("endpoint").alias("node"))
    edges = navigation_steps(v, gap_seconds)
    ranks = pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("node").alias("endpoint"), "rank")
