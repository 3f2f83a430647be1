"""Keyed pseudorandom permutation of 0 to n - 1 that any task can compute without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from tallygraph.llm.arrays import splitmix64

_ROUNDS = 8


class Permutation:
    """A Feistel network that uses cycle walking to keep its output below `size` (Black and Rogaway, 2002).

    Its domain is the next even power of two, which is less than four times `size`, so each index needs fewer than
    four iterations on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self.round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self.round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        mask = (1 << self.half) - 1
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 up to {self.size} have a place in this order."
            )
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self.half
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = right << self.half | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
