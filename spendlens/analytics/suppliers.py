"""Supplier analytics: identity resolution, market concentration, lead times and buyer networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import seconds_between
from spendlens.functions.money import mean, percent, total
from spendlens.functions.text import letters_and_digits
from spendlens.operators.dedup import top_n_per_key
from spendlens.operators.filters import (
    having,
    aggregate_non_null_groups,
    filter_purchases,
)
from spendlens.operators.graphs import bipartite_page_rank, connected_components
from spendlens.operators.joins import join_lookup
from spendlens.operators.ordered import exact_quantiles
from spendlens.operators.similarity import find_similar_pairs
from spendlens.storage import checkpoint

SECONDS_PER_HOUR = 3_600


def market_concentration(orders: DataFrame) -> DataFrame:
    """Compute the top supplier, top-five spend share and Herfindahl index per department and year."""
    market_keys = ["delivery_department", "order_year"]
    suppliers = aggregate_non_null_groups(
        filter_purchases(orders),
        [*market_keys, "supplier_name"],
        total().alias("spend"),
    )
    markets = suppliers.groupBy(*market_keys).agg(
        F.count("supplier_name").alias("supplier_count"),
        total("spend").alias("total_spend"),
        (F.sum(F.pow("spend", 2)) / F.pow(total("spend"), 2) * 100**2).alias("hhi"),
    )
    sort_key = F.struct(-F.col("spend"), "supplier_name")
    top_suppliers = (
        top_n_per_key(
            suppliers, market_keys, [F.desc("spend"), "supplier_name"], limit=5
        )
        .groupBy(*market_keys)
        .agg(
            F.min_by("supplier_name", sort_key).alias("top_supplier"),
            total("spend").alias("top5_spend"),
        )
    )
    top5_share = percent(F.col("top5_spend"), F.col("total_spend")).alias("top5_pct")
    return markets.join(top_suppliers, market_keys).select(
        *market_keys, "supplier_count", "total_spend", "top_supplier", top5_share, "hhi"
    )


def acceptance_lead_times(orders: DataFrame) -> DataFrame:
    """Summarize hours from publication to acceptance per supplier tax id, with undated and backdated order counts."""
    lead_time = F.col("wait")
    lead_times = having(orders, "supplier_ruc").select(
        "supplier_ruc",
        seconds_between(F.col("published_date"), F.col("accepted_date")).alias("wait"),
    )
    quantiles = exact_quantiles(
        lead_times.filter(lead_time >= 0),
        ["supplier_ruc"],
        "wait",
        {"median": 0.5, "p90": 0.9},
    )
    suppliers = lead_times.groupBy("supplier_ruc").agg(
        F.count("*").alias("order_count"),
        F.count_if(lead_time.isNull()).alias("undated_count"),
        F.count_if(lead_time < 0).alias("backdated_count"),
        F.count_if(lead_time >= 0).alias("timed_count"),
        mean(F.when(lead_time >= 0, lead_time)).alias("avg"),
    )
    statistics = ("avg", "median", "p90")
    return (
        suppliers.join(quantiles.drop("value_count"), "supplier_ruc", "left")
        .withColumns(
            {
                f"{name}_hours": F.col(name).cast("double") / SECONDS_PER_HOUR
                for name in statistics
            }
        )
        .drop(*statistics)
    )


def resolve_supplier_identities(orders: DataFrame) -> DataFrame:
    """Map each supplier tax id to its group: the connected component of tax ids linked by shared names.

    A group is identified by its smallest tax id, ``group_ruc``. Its spend includes cancelled orders.
    """
    orders_with_ruc = having(orders, "supplier_ruc")
    aliases = checkpoint(
        orders_with_ruc.groupBy("supplier_ruc", "supplier_name").agg(
            total().alias("spend")
        )
    )
    # Linking each tax id to the smallest one with the same name yields the same components as linking all pairs.
    named_aliases = having(aliases, "supplier_name")
    min_rucs = named_aliases.groupBy("supplier_name").agg(
        F.min("supplier_ruc").alias("anchor")
    )
    components = connected_components(
        join_lookup(named_aliases, min_rucs, ["supplier_name"]).select(
            "supplier_ruc", "anchor"
        )
    )

    members = join_lookup(
        aliases, components.toDF("supplier_ruc", "group_ruc"), ["supplier_ruc"], "left"
    ).withColumn("group_ruc", F.coalesce("group_ruc", "supplier_ruc"))
    groups = members.groupBy("group_ruc").agg(
        F.count_distinct("supplier_ruc").alias("group_size"),
        F.count_distinct("supplier_name").alias("name_count"),
        total("spend").alias("group_spend"),
    )
    return join_lookup(
        members.select("supplier_ruc", "group_ruc").distinct(), groups, ["group_ruc"]
    )


def spend_pagerank(orders: DataFrame) -> DataFrame:
    """Compute the PageRank of every supplier and buyer in the bipartite spend graph."""
    ranks = bipartite_page_rank(
        aggregate_non_null_groups(
            filter_purchases(orders),
            ["supplier_ruc", "entity_ruc"],
            total().alias("spend"),
        )
    )
    role = F.when(F.col("side") == "left", "supplier").otherwise("entity")
    return ranks.select(
        role.alias("role"),
        F.col("node").alias("ruc"),
        F.col("degree").alias("partner_count"),
        "score",
    )


def find_similar_names(orders: DataFrame) -> DataFrame:
    """Find supplier name pairs within an edit distance of two, ignoring case, accents, spacing and punctuation."""
    names = orders.select(F.col("supplier_name").alias("name")).distinct()
    names = checkpoint(
        names.withColumn("core", letters_and_digits(F.col("name")))
    ).filter(F.col("core") != "")
    normalized = names.select("core").distinct()
    matches = find_similar_pairs(normalized).unionByName(
        normalized.selectExpr("core AS text_a", "core AS text_b", "0 AS distance")
    )
    return (
        matches.join(names.toDF("one", "text_a"), "text_a")
        .join(names.toDF("other", "text_b"), "text_b")
        .filter((F.col("distance") > 0) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("name_a"),
            F.greatest("one", "other").alias("name_b"),
            "distance",
        )
    )
