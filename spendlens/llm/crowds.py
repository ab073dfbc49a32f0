"""Infer links within large groups of near-duplicates without pairwise comparisons.

The *core* of a group is the tokens present in a majority of its sets. If two sets are missing ``m1`` and
``m2`` of the ``c`` core tokens and have ``e1`` and ``e2`` extra tokens, their intersection has at least
``c - m1 - m2`` tokens and their union at most ``c + e1 + e2``. Define a set's *deviation* as
``100 * m + percent * e``: two sets are guaranteed to link if their deviations sum to at most the
*allowance*, ``(100 - percent) * c``.

Sets close enough to a core form a *dense cluster*. The bound holds for any core, so a poor grouping
only leaves more sets to compare. Each step is an aggregation or a lookup join, linear in the group size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import join_lookup

DENSE_CLUSTER_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def find_dense_clusters(
    sets: DataFrame,
    prefixes: DataFrame,
    percent: int,
    min_weight: int,
    mutual: bool,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``set_id, root, n_links`` for members of dense clusters whose total weight exceeds ``min_weight``.

    ``sets`` has ``set_id, size, copies, shingles`` and ``prefixes`` has ``set_id, weight, prefix``.
    ``root`` is the cluster's minimum id. If ``mutual`` is true, every pair of members links and ``n_links``
    counts the documents in the cluster's other sets. Otherwise members only need to link to the one
    nearest the core, which allows up to twice the deviation, and ``n_links`` is null.
    """
    postings = prefixes.select("set_id", "weight", F.explode("prefix").alias("token"))
    hot_tokens = save(
        postings.groupBy("token")
        .agg(F.sum("weight").alias("load"))
        .filter(F.col("load") > min_weight)
    )
    if hot_tokens.isEmpty():
        return sets.sparkSession.createDataFrame([], DENSE_CLUSTER_SCHEMA).limit(0)
    groups = save(
        _assign_candidate_groups(join_lookup(postings, hot_tokens, ["token"]))
    )
    deviations = save(_compute_deviations(sets.join(groups, "set_id"), percent))

    deviation = F.col("deviation")
    min_deviations = deviations.groupBy("group").agg(F.min(deviation).alias("nearest"))
    peer_deviation = deviation if mutual else F.col("nearest")
    members = join_lookup(deviations, min_deviations, ["group"]).filter(
        deviation + peer_deviation <= F.col("allowance")
    )
    agg_exprs = [
        F.min("set_id").alias("root"),
        F.sum("copies").alias("documents"),
        F.sum("weight").alias("load"),
    ]
    clusters = (
        members.groupBy("group").agg(*agg_exprs).filter(F.col("load") > min_weight)
    )
    link_count = F.when(F.lit(mutual), F.col("documents") - F.col("copies"))
    return save(
        join_lookup(members, clusters, ["group"]).select(
            "set_id", "root", link_count.alias("n_links")
        )
    )


def _assign_candidate_groups(hot_postings: DataFrame) -> DataFrame:
    """Return ``set_id, weight, group``, almost always assigning near-duplicates to the same group.

    Each set votes for its prefix token with the highest load, then joins the group with the most votes
    among sets with that token in their prefix. The second step recovers near-duplicates in which an edit
    changed the token that identifies the group.
    """
    choices = hot_postings.groupBy("set_id", "weight").agg(
        F.max(F.struct("load", "token"))["token"].alias("choice")
    )
    votes = (
        hot_postings.select("set_id", "token")
        .join(choices, "set_id")
        .groupBy("token", "choice")
        .count()
    )
    token_groups = votes.groupBy("token").agg(
        F.max(F.struct("count", "choice"))["choice"].alias("group")
    )
    return join_lookup(
        choices.withColumnRenamed("choice", "token"), token_groups, ["token"]
    ).drop("token")


def _compute_deviations(members: DataFrame, percent: int) -> DataFrame:
    """Compute each set's ``deviation`` and its group's ``allowance``.

    The collected core is always smaller than twice the group's mean set size.
    """
    counts = (
        members.select("group", F.explode("shingles").alias("token"))
        .groupBy("group", "token")
        .count()
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    core_tokens = join_lookup(
        counts.filter(F.col("count") > 1), sizes, ["group"]
    ).filter(2 * F.col("count") > F.col("members"))
    cores = core_tokens.groupBy("group").agg(F.collect_list("token").alias("core"))

    core_size, overlap = (
        F.size(tokens).cast("bigint")
        for tokens in ("core", F.array_intersect("shingles", "core"))
    )
    return join_lookup(members, cores, ["group"]).select(
        *("set_id", "group", "weight", "copies"),
        (100 * (core_size - overlap) + percent * (F.col("size") - overlap)).alias(
            "deviation"
        ),
        ((100 - percent) * core_size).alias("allowance"),
    )
