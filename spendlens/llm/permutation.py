"""A keyed pseudo-random permutation of any range, computed per index without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from spendlens.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutes ``0 .. size - 1`` using a Feistel network over the next power of four.

    Out-of-range values are re-encrypted until they are in range (cycle walking), which takes fewer
    than four passes on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._decipher)

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.size:
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys())

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._round_keys()[::-1])

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << half_bits | left

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.blake2b(self.key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )
