"""Iterative graph algorithms built from joins and aggregations, checkpointed between iterations."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
)
from spendlens.storage import checkpoint, checkpoint_with_metrics, temporary_tables

MAX_PASSES = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list. Each component is labelled by its minimum id.

    The output omits that minimum node itself, as well as nodes whose only edge is a self-loop.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) rewire the edges until every component is a star. The number of edges never grows, and the
    number of iterations is logarithmic in the length of the longest path.
    """
    high = F.col("high")
    low = F.col("low")
    node = F.col("node")
    min_neighbour = F.col("least")
    symmetric_edges = F.stack(F.lit(2), high, low, low, high).alias("node", "other")
    min_max_aggs = [F.min("other").alias("least"), F.max("other").alias("greatest")]
    # The graph has converged to stars when no node with a lower neighbour has any other neighbour.
    not_converged = F.bool_or(
        (min_neighbour < node) & (min_neighbour != F.col("greatest"))
    ).alias("unfinished")

    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    # Use temporary tables: a checkpoint would keep Spark's size estimate, which these self-joins square at every step.
    with temporary_tables(edge_list.sparkSession, "components") as materialize:
        for _ in range(MAX_PASSES):
            edges = materialize(edges.filter(high != low))
            nodes, metrics = checkpoint_with_metrics(
                edges.select(symmetric_edges).groupBy(node).agg(*min_max_aggs),
                not_converged,
            )
            if not metrics["unfinished"]:
                return nodes.filter(min_neighbour < node).select(
                    node, min_neighbour.alias("component")
                )
            edges = _small_star(_large_star(edges, nodes))
    raise RuntimeError(f"The components did not settle in {MAX_PASSES} passes")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    targets = nodes.select(
        F.col("node").alias("low"), F.least("node", "least").alias("target")
    )
    return join_lookup(edges, targets, ["low"]).select(
        "high", F.col("target").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    targets = edges.groupBy("high").agg(F.min("low").alias("target"))
    new_high = F.when(F.col("low") == F.col("target"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, targets, ["high"])
        .select(new_high.alias("high"), F.col("target").alias("low"))
        .distinct()
    )


def bipartite_page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute weighted PageRank on a bipartite graph, returning ``side, node, degree, score``.

    ``edges`` holds distinct undirected edges as left id, right id, weight.

    The two sides are updated alternately with over-relaxation, which cuts the error to about a third per
    iteration where plain iteration would leave 72 %. Each score's relative error is at most ``tolerance``.
    This bound follows from the residuals of the equations: a residual of ``e`` times the teleport term
    changes no score by more than the fraction ``e``, and a residual of ``e`` times a node's total weight
    changes its score by at most ``e * weight / (1 - damping)``.
    """
    edges = checkpoint(
        edges.toDF("left", "right", "weight").withColumn(
            "weight", F.col("weight").cast("double")
        )
    )
    nodes = checkpoint(
        edges.unpivot("weight", ["left", "right"], "side", "node")
        .groupBy("side", "node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if node_count == 0:
        return nodes.withColumnRenamed("strength", "score")

    teleport = (1 - damping) / node_count
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    strength = F.col("strength")
    score = F.col("score")
    residual = F.col("residual")
    nodes = nodes.withColumn("score", teleport + damping * strength / total_strength)

    rate = (score / strength).alias("rate")
    inflow = (F.col("rate") * F.col("weight")).alias("inflow")
    node_attrs = [
        F.max(name).alias(name) for name in ("side", "degree", "strength", "score")
    ]
    residual_agg = (teleport + damping * F.sum("inflow") - F.max(score)).alias(
        "residual"
    )
    next_score = score + relaxation * residual
    # Split the tolerance evenly between the teleport-based and the weight-based error bounds.
    max_excess = F.max((F.abs(residual) - tolerance / 2 * teleport) / strength).alias(
        "excess"
    )
    min_rate = F.min(score / strength).alias("least_rate")

    sides = {side: nodes.filter(F.col("side") == side) for side in ("left", "right")}
    metrics = {}
    for dst, src in [("left", "right"), ("right", "left")] * MAX_PASSES:
        rates = broadcast_if_small(
            sides[src].select(F.col("node").alias(src), rate),
            node_count,
            max_broadcast_rows,
        )
        inflows = edges.join(rates, src).select(F.col(dst).alias("node"), inflow)
        residuals = (
            inflows.unionByName(sides[dst], allowMissingColumns=True)
            .groupBy("node")
            .agg(*node_attrs, residual_agg)
        )
        updated, metrics[dst] = checkpoint_with_metrics(
            residuals.withColumn("score", next_score), max_excess, min_rate
        )
        # The residuals refer to the scores before this update. The source side's have only shrunk since they were measured.
        threshold = (
            tolerance
            / 2
            * (1 - damping)
            * (1 - tolerance)
            * min(side["least_rate"] for side in metrics.values())
        )
        if src in metrics and max(side["excess"] for side in metrics.values()) <= max(
            threshold, 0
        ):
            return reduce(
                DataFrame.union,
                (
                    side.select("side", "node", "degree", "score")
                    for side in sides.values()
                ),
            )
        sides[dst] = updated
    raise RuntimeError(f"The scores did not settle in {MAX_PASSES} passes")
