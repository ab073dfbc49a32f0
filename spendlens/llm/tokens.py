"""Tokenise a text column, caching the token ids of each distinct word per worker.

For tokenizers that split on whitespace and punctuation before merging, a text's ids are the
concatenation of its words' ids. Most words in a corpus are repeats, so caching their ids is
several times faster than tokenising every text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendlens.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from spendlens.llm.batches import release_memory
from spendlens.llm.words import hash_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# A worker clears its word cache when it exceeds this size or has been idle for this long.
MAX_CACHE_BYTES = 64 << 20
IDLE_TIMEOUT_SECONDS = 3

_SPACE, _UNCERTAIN, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(5)
# A space is not a safe word start if followed by a control character, a special token or non-ASCII whitespace.
_BYTE_CLASSES = {
    **{byte: _UNCERTAIN for byte in (*range(0x20), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3)},
    **{byte: _SPACE for byte in b" \n"},
    **{byte: _ALPHANUMERIC for byte in range(0x80) if chr(byte).isalnum()},
    **{byte: _PUNCTUATION for byte in b'.,;:!?")#$%&*'},
}
_CLASSES = np.array([_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256)], np.uint8)

_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's a  probe,\n\nof 12.50 words... (naïve) I'LL\tsay  so! "

_expiry_timers: list[Timer] = []


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file, which must exist at the same path on every executor."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def encode_texts(
    texts: pa.Array, tokenizer: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Call :meth:`Encoder.encode` on this worker's encoder, which is reused across tasks until the idle timeout."""
    while _expiry_timers:
        _expiry_timers.pop().cancel()
    encoded = _load_encoder(tokenizer).encode(texts, end_id)
    _expiry_timers.append(timer := Timer(IDLE_TIMEOUT_SECONDS, _release_encoder))
    timer.daemon = True
    timer.start()
    return encoded


def vocabulary_size(tokenizer: str) -> int:
    return Tokenizer.from_file(tokenizer).get_vocab_size()


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> Encoder:
    return Encoder(path)


def _release_encoder() -> None:
    _load_encoder.cache_clear()
    release_memory()


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Falls back to encoding whole texts if a probe text shows that the tokenizer merges across word boundaries.
    """

    def __init__(self, path: str, memory_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._memory_bytes = memory_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Without special tokens to add, a post-processor would only shift the tokens' offsets.
        self._tokenizer.post_processor = None
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._splits_words = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_each(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each, and return the uint32 ids and per-text offsets."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self._splits_words
            else self._encode_each(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, boundaries).view(pa.string()).dictionary_encode()
        dictionary_token_ids = self._recall(words.dictionary)
        ids = dictionary_token_ids.take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._entries.nbytes
            > self._memory_bytes
        ):
            self._forget()
        data, offsets = from_binary(words)
        hashes = hash_ranges(data, offsets[:-1], np.diff(offsets))
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        entries = np.empty(len(words), np.int32)
        entries[sort_order] = self._entries.take(positions, mode="clip")

        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )[sort_order]
        misses = sort_order[is_miss]
        has_leading_space = _is_word_start(
            *(
                _CLASSES[data.take(offsets[misses] + lookahead, mode="clip")]
                for lookahead in (0, 1)
            )
        )
        has_leading_space &= np.diff(offsets)[misses] > 1
        new_ids = self._encode_joined(
            words.take(misses[has_leading_space])
        ), self._encode_each(words.take(misses[~has_leading_space]))

        encoded_indices = np.append(
            misses[has_leading_space], misses[~has_leading_space]
        )
        entries[encoded_indices] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
        self._entries = np.insert(self._entries, positions[is_miss], entries[misses])
        self._words = pa.concat_arrays([self._words, words.take(encoded_indices)])
        self._ids = pa.concat_arrays([self._ids, *(to_lists(*ids) for ids in new_ids)])
        return self._ids.take(entries)

    def _forget(self) -> None:
        """Reset the cache to just the empty word. ``_entries`` maps the sorted hashes to the words and their ids."""
        self._words, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.uint32()))
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise space-prefixed words in concatenated batches, then split the ids per word by token offset."""
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        ids, starts, counts = [], [], []
        for text in pc.binary_join(to_lists(words, batch_offsets), "").to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            starts += map(itemgetter(0), encoding.offsets)
            counts.append(len(encoding))
        token_positions = np.array(starts, np.int64) + np.repeat(
            char_offsets[batch_offsets[:-1]], counts
        )
        return np.array(ids, np.uint32), np.searchsorted(token_positions, char_offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _is_word_start(current_class: np.ndarray, next_class: np.ndarray) -> np.ndarray:
    """Return whether each pair of byte classes is a space followed by the first byte of a word."""
    return (current_class == _SPACE) & (next_class > _UNCERTAIN)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token can span: between texts, and before a word's leading space or trailing punctuation."""
    classes = np.frombuffer(data.tobytes().translate(_CLASSES.tobytes()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _is_word_start(classes[:-1], classes[1:])
    # A text's trailing space must not be treated as the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
