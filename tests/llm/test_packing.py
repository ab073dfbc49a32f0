import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.bin_packing import best_fit_decreasing, fix_dominant_bins
from spendlens.llm.packing import assemble_sequences, tokenize_and_split, pack
from spendlens.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_texts,
)

FRAGMENTS = [
    *"aeZ9 \n\t\r.,!'\"<=é東🙂Σİß\x1f\x85\xa0\u2003\u3000\u0301\u0338\u1100\u1161"
]
FRAGMENTS += ["  ", " ", " ", "'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer_path(name), memory_bytes=100_000)
    for batch in range(12):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))
            for _ in range(batch * 60)
        ] + [""]
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            [*encoding.ids, 7]
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def expand_bins(groups):
    return [
        [length for length, repeats in group.runs for _ in range(repeats)]
        for group in groups
        for _ in range(group.count)
    ]


@cache
def fewest_bins(items, capacity, free_space=()):
    """Return the minimum number of bins, found by exhaustive search."""
    if not items:
        return len(free_space)
    next_states = [
        (*free_space[:i], space - items[0], *free_space[i + 1 :])
        for i, space in enumerate((*free_space, capacity))
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def test_fixing_dominant_bins_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(2), Counter()
    for _ in range(400):
        items = sorted(
            (rng.randint(rng.choice([1, 6]), 18) for _ in range(8)), reverse=True
        )
        fixed_groups, remaining = fix_dominant_bins(np.bincount(items, minlength=25))
        bins, remaining = (
            expand_bins(fixed_groups),
            np.repeat(np.arange(25), remaining)[::-1].tolist(),
        )
        assert sorted(sum(bins, remaining), reverse=True) == items and all(
            sum(bin_items) <= 24 for bin_items in bins
        )
        assert len(bins) + fewest_bins(tuple(remaining), 24) == fewest_bins(
            tuple(items), 24
        )
        bin_sizes.update(map(len, bins))
    assert set(bin_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(3)
    for _ in range(100):
        items, loads = (
            sorted(
                (rng.randint(1, rng.choice([6, 30])) for _ in range(80)), reverse=True
            ),
            [],
        )
        for item in items:
            best_load = max((load for load in loads if load + item <= 30), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        bins = expand_bins(best_fit_decreasing(np.bincount(items, minlength=31)))
        assert (
            sorted(map(sum, bins)) == sorted(loads)
            and sorted(sum(bins, []), reverse=True) == items
        )


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    path = tokenizer_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *random_texts(150, (1, 70)), *["hot"] * 90]
    packed_df = pack(
        tokenize_and_split(
            create_documents_df(spark, texts), path, end_id=0, capacity=128
        ),
        capacity=128,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 128 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(path)
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 128
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored))
        > 128 * (len(sequences) - 3)
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    path = tokenizer_path("word_bpe_49k.json")
    pieces_df = tokenize_and_split(
        spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], DOCUMENT_SCHEMA),
        path,
        end_id=0,
    )
    packed_df = pack(
        pieces_df.withColumns({"rank": F.lit("mine"), "offset": F.lit("old")})
    )
    assert sorted(packed_df.select("sequence_id", "offset", "rank").collect()) == [
        (0, offset, "mine") for offset in (0, 2, 4)
    ]
    assert (
        pack(
            tokenize_and_split(create_documents_df(spark, []), path, end_id=0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(pieces_df, capacity=1)
