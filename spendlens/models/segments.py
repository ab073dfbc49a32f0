"""Cluster buyers by the categories of computers they order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import COMPUTER_CATEGORIES
from spendlens.operators.filters import filter_active_orders, aggregate_non_null_groups
from spendlens.storage import checkpoint

SHARE_COLUMNS = (
    "desktop_share",
    "laptop_share",
    "all_in_one_share",
    "workstation_share",
    "mobile_workstation_share",
)
MAX_PASSES = 1_000

# k-means has converged when at most this fraction of buyers would change segment.
CONVERGENCE_TOLERANCE = 0.002

# Shares are summed as integer multiples of this unit, so that centroids do not depend on summation order.
_SHARE_UNIT = 1e-9

_SEGMENTS = range(len(SHARE_COLUMNS))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` to a buyer's nearest centroid and its ``segment``."""

    def build_candidate_sql(segment: int) -> str:
        diffs = (
            f"({name} - {coordinate!r}D)"
            for name, coordinate in zip(SHARE_COLUMNS, centroids[segment])
        )
        return f"struct({' + '.join(f'{diff} * {diff}' for diff in diffs)} AS distance, {segment} AS segment)"

    return F.expr(f"least({', '.join(map(build_candidate_sql, _SEGMENTS))})")


def _fit_centroids(buyers: DataFrame) -> list[list[float]]:
    """Run k-means (Lloyd's algorithm) until the segment assignments converge, and return the centroids."""
    sums = F.array(
        *(
            F.sum((F.col(name) / _SHARE_UNIT + 0.5).cast("bigint"))
            for name in SHARE_COLUMNS
        )
    )
    n_reassigned = F.count_if(F.col("now.segment") != F.col("before"))
    aggregations = (
        F.count("*").alias("size"),
        n_reassigned.alias("moved"),
        sums.alias("sums"),
    )
    previous = centroids = [
        [float(axis == segment) for axis in _SEGMENTS] for segment in _SEGMENTS
    ]
    for iteration in range(MAX_PASSES):
        assigned = buyers.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "before": _nearest_centroid(previous)["segment"],
            }
        )
        # Safe to collect: one row per segment.
        segments = assigned.groupBy("now.segment").agg(*aggregations).collect()
        if iteration > 0 and sum(
            row.moved for row in segments
        ) <= CONVERGENCE_TOLERANCE * sum(row.size for row in segments):
            return previous
        means = {
            row.segment: [share_sum * _SHARE_UNIT / row.size for share_sum in row.sums]
            for row in segments
        }
        # Reinitialise one empty segment at the buyer farthest from its assigned centroid.
        if means and (empty_segments := set(_SEGMENTS) - set(means)):
            farthest_buyer = assigned.orderBy(
                F.desc("now.distance"), *SHARE_COLUMNS
            ).first()
            if farthest_buyer.now.distance > _SHARE_UNIT:
                means[min(empty_segments)] = [
                    farthest_buyer[name] for name in SHARE_COLUMNS
                ]
        previous, centroids = centroids, [
            means.get(segment, centroids[segment]) for segment in _SEGMENTS
        ]
    raise RuntimeError(f"The segments did not settle in {MAX_PASSES} passes")


def segment_buyers(orders: DataFrame) -> DataFrame:
    """Return each buyer's share of active orders in the five computer categories, and its ``segment`` (0 to 4).

    Uses k-means initialised with a one-hot centroid per category, so the first iteration groups buyers
    by their largest share and later ones refine the clusters. MLlib's DataFrame k-means does not accept
    initial centroids, so each iteration is implemented here as one aggregation.
    """
    shares = [
        (F.count_if(F.col("category") == category) / F.count("*")).alias(name)
        for name, category in zip(SHARE_COLUMNS, COMPUTER_CATEGORIES)
    ]
    computer_orders = filter_active_orders(orders).filter(
        F.col("category").isin(*COMPUTER_CATEGORIES)
    )
    buyers = checkpoint(
        aggregate_non_null_groups(
            computer_orders, ["entity_ruc"], F.count("*").alias("order_count"), *shares
        )
    )
    return buyers.withColumn(
        "segment", _nearest_centroid(_fit_centroids(buyers))["segment"]
    )
