"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Filter out documents with too many unique shingles to link to any other. This handles most of a corpus
   while shuffling only six bytes per shingle.
2. Deduplicate the remaining shingle sets, so exact duplicates need no comparisons.
3. Count shingle frequencies and select a prefix of each set's rarest shingles by estimated cost
   (see :mod:`spendlens.llm.prefix_filter`). Passages shared by many documents sort last.
4. Where many prefixes share a hot token, infer the links among near-duplicates from their distance to a
   common core (see :mod:`spendlens.llm.crowds`). Members of the same dense cluster are never compared.
5. Partition the sets into size-bounded blocks that co-locate near-duplicates. A set is compared with another
   block only if their prefixes share a token; each such pair of blocks, a tile, is one unit of work.
6. Emit a spanning forest and link counts per tile instead of pairs, then merge the forests.

Runtime for a dense cluster is therefore linear in its size. Borderline sets, which may or may not link,
are compared with all their candidates across many tasks with bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches, deduplicate_by_id, text_of
from spendlens.llm.crowds import find_dense_clusters
from spendlens.llm.prefix_filter import (
    PREFIXED_SET_SCHEMA,
    TILE_LINK_SCHEMA,
    add_prefixes,
    link_tile,
)
from spendlens.llm.shingles import count_unique_shingles, shingle_set
from spendlens.operators.graphs import connected_components
from spendlens.operators.joins import repartition_for_fan_out, join_lookup
from spendlens.operators.ordered import add_running_total
from spendlens.storage import save_table, temporary_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Approximate number of tokens per block, including ``_SET_OVERHEAD_TOKENS`` for each set.
BLOCK_TOKENS = 400_000
_SET_OVERHEAD_TOKENS = 500


def similarity_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Two documents link if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the minimum id in the document's connected component, and
    ``n_links`` counts its direct neighbours. Shingles are compared by 64-bit hashes. If ``count_links``
    is false, ``n_links`` is omitted and the same components are found with fewer comparisons.

    A null text, or one without words, has no shingles and no links. Rows are deduplicated by id,
    keeping the maximum text. Rows with a null id are dropped.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 percent, not {percent}"
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text")).dropna(
        subset="doc_id"
    )
    with temporary_tables(docs.sparkSession, "jaccard") as save:
        singletons = save(_find_singletons(texts, width, percent))
        shingled_docs = save(
            _with_shingles(
                deduplicate_by_id(texts).join(singletons, "doc_id", "left_anti"), width
            )
        )
        sets = save(_deduplicate_sets(shingled_docs))
        prefixed = save(_with_prefixes(sets, percent))
        prefixes = prefixed.select("set_id", _set_weight(), "prefix")
        clusters = find_dense_clusters(
            sets,
            prefixes,
            percent,
            min_weight=block_tokens,
            mutual=count_links,
            save=save,
        )
        forests = save(
            _link_similar_sets(prefixed, clusters, percent, block_tokens, save)
        ).unionByName(clusters)
        classes = singletons.unionByName(
            _assign_document_classes(shingled_docs, sets, forests)
        )
        return save_table(
            classes if count_links else classes.drop("n_links"), "similarity-classes"
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the minimum id in each similarity class, with its columns unchanged.

    Rows are also deduplicated by id, but all rows with a null id are kept. ``options`` are passed to
    :func:`similarity_classes`.
    """
    duplicates = similarity_classes(docs, count_links=False, **options).filter(
        F.col("doc_id") != F.col("component_id")
    )
    deduplicated = deduplicate_by_id(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _find_singletons(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return singleton classes for documents that share too few shingles with the rest of the corpus to link."""
    size = F.max("n_shingles")
    is_singleton = (F.count("*") == 1) & (
        (size == 0) | (100 * (size - F.max("n_own")) < percent * size)
    )
    stats = (
        count_unique_shingles(texts, width)
        .groupBy("doc_id")
        .agg(size.alias("n_shingles"), is_singleton.alias("alone"))
    )
    singleton_columns = [
        F.col("doc_id").alias("component_id"),
        F.lit(0).cast("bigint").alias("n_links"),
    ]
    return stats.filter("alone").select("doc_id", "n_shingles", *singleton_columns)


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute each document's set of ``shingles``, along with its ``size`` and 128-bit ``signature``."""
    signature = F.struct(
        F.xxhash64("shingles").alias("high"),
        F.xxhash64(F.lit(1), "shingles").alias("low"),
    )
    shingled_docs = texts.select(
        "doc_id", shingle_set(F.col("text"), width).alias("shingles")
    )
    return shingled_docs.withColumns(
        {"size": F.size("shingles").cast("bigint"), "signature": signature}
    )


def _deduplicate_sets(shingled_docs: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its document count, using the minimum ``doc_id`` as ``set_id``."""
    agg_exprs = [
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
    ]
    return (
        shingled_docs.filter(F.col("size") > 0)
        .groupBy("signature", "size")
        .agg(*agg_exprs)
    )


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that share enough tokens with other sets to link, with their shared tokens and prefixes."""
    tokens = sets.select("set_id", F.explode("shingles").alias("token"))
    frequencies = tokens.groupBy("token").count().filter(F.col("count") > 1)
    candidate_sets = (
        repartition_for_fan_out(join_lookup(tokens, frequencies, ["token"]), "set_id")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("token", "count")).alias("shared"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .filter(100 * F.size("shared").cast("bigint") >= percent * F.col("size"))
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (add_prefixes(batch, percent) for batch in batches)

    return map_batches(candidate_sets, compute_prefixes, PREFIXED_SET_SCHEMA)


def _set_weight() -> Column:
    return (F.col("n_shared") + _SET_OVERHEAD_TOKENS).alias("weight")


def _link_similar_sets(
    prefixed: DataFrame,
    clusters: DataFrame,
    percent: int,
    block_tokens: int,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the spanning forest and link counts of every tile. Any two sets are compared in at most one tile."""
    with_clusters = prefixed.join(
        clusters.select("set_id", F.col("root").alias("crowd")), "set_id", "left"
    )
    sort_key = F.struct("crowd", "anchor", "set_id").alias("place")
    with_totals = add_running_total(
        with_clusters.select(sort_key, _set_weight()), [], "place", "weight"
    )
    blocks = save(
        with_totals.select(
            "place.*", F.floor(F.col("running_total") / block_tokens).alias("block")
        )
    )

    # Route sets by (block, anchor) so that a token shared by many near-duplicates produces few rows.
    prefixes = prefixed.select("set_id", "prefix").join(blocks, "set_id")
    postings = prefixes.select(
        "block", "anchor", "crowd", F.explode("prefix").alias("token")
    ).distinct()
    tile_key = [
        F.least("block", "host").alias("low"),
        F.greatest("block", "host").alias("high"),
    ]
    cluster_id = F.coalesce("crowd", "set_id").alias("crowd")
    assignments = blocks.join(
        _find_candidate_blocks(postings), ["block", "anchor"]
    ).select("set_id", "block", cluster_id, *tile_key)

    payloads = prefixed.withColumn("prefix_length", F.size("prefix")).drop(
        "prefix", "anchor", "n_shared"
    )
    tiles = repartition_for_fan_out(
        payloads.join(assignments, "set_id"), "low", "high"
    ).groupBy("low", "high")
    return tiles.applyInArrow(lambda rows: link_tile(rows, percent), TILE_LINK_SCHEMA)


def _find_candidate_blocks(postings: DataFrame) -> DataFrame:
    """For each ``block`` and ``anchor``, find the target blocks (``host``) with a candidate outside a set's cluster.

    Tokens are joined to clusters before blocks, so block pairs within a dense cluster are never generated.
    """
    targets = postings.select(
        "token", F.col("crowd").alias("host_crowd"), F.col("block").alias("host")
    ).distinct()
    by_cluster = join_lookup(
        postings, targets.select("token", "host_crowd").distinct(), ["token"]
    )
    cross_cluster = by_cluster.filter(
        F.coalesce(F.col("crowd") != F.col("host_crowd"), F.lit(True))
    )
    return (
        join_lookup(cross_cluster, targets, ["token", "host_crowd"])
        .select("block", "anchor", "host")
        .distinct()
    )


def _assign_document_classes(
    shingled_docs: DataFrame, sets: DataFrame, forests: DataFrame
) -> DataFrame:
    """Join each set's connected component and link count back to its documents."""
    components = connected_components(
        forests.select("set_id", "root")
    ).withColumnRenamed("node", "set_id")
    link_counts = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    per_set = (
        sets.drop("size", "shingles")
        .join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
    )
    return shingled_docs.join(per_set, "signature", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "set_id", "doc_id").alias("component_id"),
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
    )
