"""Find and remove benchmark passages in training documents.

Each task builds an FM-index over a shard of its input documents, runs a backward search for all
benchmark phrases at once, locates the matches and merges them into removal spans. The documents
are never shuffled, and words are compared exactly rather than by hash.

The benchmark's size is measured first so that it can be broadcast in bounded blocks. Each
additional block requires another pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import concat_ranges, row_sums, to_lists, to_struct
from spendlens.llm.batches import SPANS_TYPE, make_chunked_udf, text_of, expand_struct
from spendlens.llm.editing import replace_spans
from spendlens.llm.fm_index import NO_WORD, FMIndex
from spendlens.llm.words import ALPHANUMERIC, Words
from spendlens.operators.ordered import add_running_total
from spendlens.storage import save_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# A block's phrases use about ten times as much memory as its text.
BENCHMARK_BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = f"""n_words bigint, n_hit bigint, hit_words {SPANS_TYPE}, removal_spans {SPANS_TYPE}, remaining_text string,
    item_ids array<string>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. The search
    phrases are each item's n-grams of ``window`` words; a shorter item is a single phrase.

    - ``n_words``, ``n_hit``: the total word count and the number of words covered by a match
    - ``hit_words``, ``removal_spans``: the merged matches, as word offsets and as code point offsets
    - ``remaining_text``: the text with those spans removed; null if there are none
    - ``item_ids``: the ids of the matched items, as distinct sorted strings
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` of ``n_words``

    Null and empty texts on either side have no words and match nothing. Items with a null id are
    searched for but not listed. Duplicate items count once; duplicate documents each get the same result.
    """
    result = docs.withColumns(
        {
            "hit_words": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            result = save_table(result, "contamination")
        phrases = docs.sparkSession.sparkContext.broadcast(
            _PhraseIndex.of(block, window)
        )
        search_udf = make_chunked_udf(
            partial(_search_shard, phrases=phrases), _OVERLAP_SCHEMA
        )
        result = expand_struct(result, search_udf(text_of(), "hit_words", "item_ids"))
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove any benchmark matches from the rest.

    The columns are preserved, and texts without a match, including nulls, are unchanged. ``options``
    are passed to :func:`find_contamination`.
    """
    flagged = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    cleaned = F.col("row").withField("text", F.coalesce("remaining_text", "row.text"))
    return (
        flagged.filter(~F.col("contaminated"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("string"), text_of().alias("text"))
    with_sizes = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    )
    block_count = math.ceil(
        (with_sizes.agg(F.sum("bytes")).first()[0] or 0) / block_bytes
    )
    if block_count <= 1:
        yield items.toArrow()
        return
    with_totals = add_running_total(
        with_sizes.distinct().withColumn("item", F.struct(*items.columns)),
        [],
        "item",
        "bytes",
    )
    for block in range(block_count):
        yield with_totals.filter(
            F.floor((F.col("running_total") - 1) / block_bytes) == block
        ).select(items.columns).toArrow()


@dataclass(frozen=True)
class _PhraseIndex:
    """Inverted index from the distinct phrases in a benchmark block to the items containing them."""

    vocabulary: pa.Array
    words: np.ndarray  # one row of vocabulary indices per phrase
    holders: np.ndarray
    holder_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _PhraseIndex:
        tokens = Words.split(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = tokens.numbered()
        word_counts = tokens.counts
        window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        positions = concat_ranges(tokens.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(window)
        ngrams = encoded.indices.to_numpy().take(positions, mode="clip")
        ngrams[positions >= tokens.offsets[item_indices + 1, None]] = NO_WORD
        phrases, phrase_indices = np.unique(ngrams, axis=0, return_inverse=True)
        pairs = np.unique(phrase_indices.ravel() << 32 | item_indices)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(phrases) + 1))
        return cls(
            encoded.dictionary,
            phrases,
            pairs.astype(np.int32),
            offsets,
            items["item_id"].combine_chunks(),
        )

    def occurrences(self, shard: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and starting word offset of every match in ``shard``."""
        encoded = shard.numbered()
        missing_id = NO_WORD - 1
        shard_word_ids = (
            pc.index_in(self.vocabulary, encoded.dictionary)
            .fill_null(missing_id)
            .to_numpy()
        )
        remapped = np.append(shard_word_ids, np.int32(NO_WORD))[self.words]
        candidates = np.flatnonzero((remapped != missing_id).all(axis=1))
        matches, starts = FMIndex(encoded.indices.to_numpy(), shard.offsets).find(
            remapped[candidates]
        )
        return candidates[matches], starts

    def items_by_text(
        self, texts: np.ndarray, phrases: np.ndarray
    ) -> Iterator[tuple[int, str | None]]:
        """Map (text index, phrase index) pairs to distinct (text index, item id) pairs."""
        pairs = np.unique(texts << 32 | phrases)
        phrases = pairs & 0xFFFFFFFF
        starts = self.holder_offsets[phrases]
        counts = self.holder_offsets[phrases + 1] - starts
        pairs = np.unique(
            np.repeat(pairs >> 32, counts) << 32
            | self.holders[concat_ranges(starts, counts)]
        )
        return zip(
            (pairs >> 32).tolist(), self.item_ids.take(pairs & 0xFFFFFFFF).to_pylist()
        )


def _search_shard(
    texts: pa.Array, prior_hits: pa.Array, prior_item_ids: pa.Array, phrases: Broadcast
) -> pa.Array:
    """Search a shard for one block's phrases and merge the matches with those from previous blocks."""
    shard = Words.split(texts, ALPHANUMERIC, lower=True)
    block = phrases.value
    phrase_indices, starts = block.occurrences(shard)
    ends = starts + (block.words[phrase_indices] != NO_WORD).sum(axis=1)

    item_ids = [set(ids) for ids in prior_item_ids.to_pylist()]
    for text_index, item_id in block.items_by_text(
        shard.text_of(starts), phrase_indices
    ):
        item_ids[text_index].add(item_id)

    text_starts = shard.offsets[pc.list_parent_indices(prior_hits).to_numpy()]
    prior_spans = prior_hits.flatten()
    starts, ends = shard.merge_ranges(
        np.append(starts, text_starts + prior_spans.field("start").to_numpy()),
        np.append(ends, text_starts + prior_spans.field("end").to_numpy()),
    )
    offsets = np.searchsorted(starts, shard.offsets)
    text_starts = shard.offsets[shard.text_of(starts)]
    spans = shard.character_spans(starts, ends)
    return to_struct(
        n_words=shard.counts,
        n_hit=row_sums(ends - starts, offsets),
        hit_words=to_lists(
            to_struct(start=starts - text_starts, end=ends - text_starts), offsets
        ),
        removal_spans=spans,
        remaining_text=replace_spans(texts, spans, ""),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    )
