"""An exact string similarity self-join for edit distances of up to two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import repartition_for_fan_out, join_lookup
from spendlens.storage import checkpoint

MAX_EDITS = 2

# Comparisons per bucket are capped at those of a self-join of this many strings.
MAX_BUCKET_SIZE = 1_000

_NUM_SEGMENTS = MAX_EDITS + 1


def find_similar_pairs(
    texts: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` at edit distance one or two from a column of distinct strings.

    Two edits leave at least one of a string's three segments intact, so strings are bucketed by segment
    and probed with the substrings that could match one (Li et al., "Pass-Join", 2011). A common segment,
    such as a company's legal form, would fill its bucket with unrelated strings. A bucket whose members
    times probes exceed the square of ``max_bucket_size`` is therefore not joined; its strings are matched
    on their variants with up to two deletions (Bocek et al., "FastSS", 2007), which costs more per
    string but yields only close candidates. Neither method misses a pair.
    """
    entries = _bucket_entries(
        texts.toDF("text").withColumn("parity", _char_parity_mask("text"))
    )
    comparisons = entries.groupBy("bucket").agg(
        (F.count_if("is_member") * F.count("*").cast("double")).alias("work")
    )
    bucket_flags = comparisons.filter("work > 0").select(
        "bucket", (F.col("work") > max_bucket_size**2).alias("is_crowded")
    )
    entries = checkpoint(join_lookup(entries, bucket_flags, ["bucket"]))

    small_bucket_entries = repartition_for_fan_out(
        entries.filter(~F.col("is_crowded")), "bucket"
    )
    pairs = _verify_candidate_pairs(
        small_bucket_entries.filter("is_member"), small_bucket_entries
    )
    skewed_entries = entries.filter("is_crowded").select("text", "parity")
    if not skewed_entries.isEmpty():
        deletion_variants = _deletion_entries(
            repartition_for_fan_out(skewed_entries, "text").distinct()
        )
        pairs = pairs.union(
            _verify_candidate_pairs(deletion_variants, deletion_variants)
        )
    return pairs.distinct()


def _char_parity_mask(text_column: str) -> Column:
    """Build a bitmask of the characters that occur an odd number of times. An edit flips at most two bits."""

    def toggle_bit(mask: Column, character: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.ascii(character) % 64
            )
        )

    return F.aggregate(F.split(text_column, ""), F.lit(0).cast("bigint"), toggle_bit)


def _bucket_entries(texts: DataFrame) -> DataFrame:
    """Return ``text, parity, bucket, is_member`` for each string's segments and probes.

    A probe is a substring that could match a segment of a string of equal or shorter length.
    """
    # Edits before an intact segment shift it, and edits after it account for the remaining length difference.
    probes = [
        f"named_struct('part', {segment}, 'shorter_by', {length_diff}, 'shift', {shift})"
        for segment in range(_NUM_SEGMENTS)
        for length_diff in range(MAX_EDITS + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]
    segment = F.col("part")
    shift = F.col("shift")
    length_diff = F.col("shorter_by")
    length = F.length("text") - length_diff
    start, end = (
        F.floor(length * boundary / _NUM_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    return (
        texts.select("*", F.inline(F.expr(f"array({', '.join(probes)})")))
        .filter((length >= 0) & (start + shift >= 0))
        .select(
            "text",
            "parity",
            F.xxhash64(
                length, segment, F.substr("text", start + shift + 1, end - start)
            ).alias("bucket"),
            ((length_diff == 0) & (shift == 0)).alias("is_member"),
        )
    )


def _deletion_entries(texts: DataFrame) -> DataFrame:
    """Return ``text, parity, bucket`` per distinct variant with up to two deletions. Position 0 deletes nothing."""

    def delete_char(text: Column, position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    later_position = F.col("later")
    earlier_position = F.col("earlier")
    return (
        texts.withColumn("later", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn("shortened", delete_char(F.col("text"), later_position))
        .withColumn(
            "earlier",
            F.explode(F.sequence(F.lit(0), F.greatest(later_position - 1, F.lit(0)))),
        )
        .select(
            "text",
            "parity",
            F.xxhash64(delete_char(F.col("shortened"), earlier_position)).alias(
                "bucket"
            ),
        )
        .distinct()
    )


def _verify_candidate_pairs(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket and are one or two edits apart. The result may contain duplicates."""
    left = F.col("member.text")
    right = F.col("visitor.text")
    is_ordered = F.struct(F.length(left), left) < F.struct(F.length(right), right)
    passes_parity_filter = (
        F.bit_count(F.col("member.parity").bitwiseXOR(F.col("visitor.parity")))
        <= 2 * MAX_EDITS
    )
    distance = F.levenshtein(left, right, MAX_EDITS)
    # Force a sort-merge join: Spark's size estimates ignore the fan-out and could wrongly trigger a broadcast.
    return (
        members.alias("member")
        .join(probes.hint("merge").alias("visitor"), "bucket")
        .filter(passes_parity_filter & is_ordered & (distance > 0))
        .select(
            F.least(left, right).alias("text_a"),
            F.greatest(left, right).alias("text_b"),
            distance.alias("distance"),
        )
    )
