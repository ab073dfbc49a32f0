"""Property-based tests comparing the array kernels with pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm.arrays import lengths_to_offsets, iter_row_slices
from spendlens.llm.fm_index import NO_WORD, FMIndex
from spendlens.llm.suffixes import (
    build_lcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from spendlens.llm.words import ALPHANUMERIC, Words

property_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
TEXTS = st.lists(st.text("abAB1é東 \n.\x00", max_size=40), max_size=6)
TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4
)


def flat(texts):
    return np.array(
        [word for text in texts for word in text], np.int32
    ), lengths_to_offsets([len(text) for text in texts])


@property_settings
@given(TEXTS)
def test_word_splitting_encoding_and_hashing_are_consistent(texts):
    words = Words.split(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    decoded_words = words.numbered().to_pylist()
    assert decoded_words == [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(decoded_words, words.hashes)))
        == len(set(decoded_words))
        == len(set(words.hashes))
    )


@property_settings
@given(TEXTS)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts):
    hashes, offsets = Words.split(pa.array(texts, pa.string())).shingle_sets(3)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    tokenized = [text.encode().split() for text in texts]
    expected = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in tokenized
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_words_with_reordered_blocks_hash_differently():
    words = Words.split(
        pa.array(
            [
                "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
            ]
        )
    )
    assert len(set(words.hashes)) == 3


@property_settings
@given(TOKEN_SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(texts):
    symbols = concat_with_sentinels(*flat(texts))
    suffix_array = build_suffix_array(symbols)
    sequence = symbols.tolist()
    assert suffix_array.tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )
    expected_lcp = [
        [a == b for a, b in zip(sequence[i:], sequence[j:])].index(False)
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(symbols, suffix_array).tolist() == [0, *expected_lcp]


@property_settings
@given(
    TOKEN_SEQUENCES,
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=4), max_size=5),
    st.integers(1, 9),
)
def test_fm_index_finds_all_matches_within_document_boundaries(
    texts, phrases, sample_interval
):
    texts = [*texts, [0, 1, 2]]
    word_ids, offsets = flat(texts)
    phrase_matrix = np.array(
        [phrase + [NO_WORD] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    expected = [
        (phrase_index, offset + start)
        for phrase_index, phrase in enumerate(phrases)
        for text, offset in zip(texts, offsets)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(zip(*FMIndex(word_ids, offsets, sample_interval).find(phrase_matrix)))
        == expected
    )


def test_row_slices_respect_limits_without_splitting_rows():
    row_slices = iter_row_slices(
        lengths_to_offsets([4, 4, 4, 50, 0, 0, 0, 0]), max_values=10, max_rows=3
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in row_slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
