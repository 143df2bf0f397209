"""Keyed permutations of the numbers below any size: a Feistel network over the next
power of four, walked until it lands below the size (cycle-walking)."""

from __future__ import annotations

import hashlib

import numpy as np

from orderflow.llm.flat import mix

ROUNDS = 6


def round_keys(key: str) -> list[int]:
    return [int.from_bytes(hashlib.sha256(f"{key}/{i}".encode()).digest()[:8]) for i in range(ROUNDS)]


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """The place of each value among `size` places (at most 2**62); no two share one."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, keys = np.uint64((1 << half) - 1), [np.uint64(k) for k in round_keys(key)]
    out = np.asarray(values).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


class Cycle:
    """One keyed cycle through all numbers below a size of any length: after(x) is never x,
    differs for different x, and needs no table. Works on Python integers."""

    def __init__(self, size: int, key: str):
        self.size, self.half = size, max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        self.mask, self.key = (1 << self.half) - 1, key.encode()

    def _round(self, value: int, i: int) -> int:
        bits = b"%x:%x:%x" % (i, self.size, value)
        wide = hashlib.shake_128(self.key + b"/" + bits).digest(-(-self.half // 8))
        return int.from_bytes(wide) & self.mask

    def _forth(self, x: int) -> int:
        while True:
            left, right = x >> self.half, x & self.mask
            for i in range(ROUNDS):
                left, right = right, left ^ self._round(right, i)
            x = left << self.half | right
            if x < self.size:
                return x

    def _back(self, x: int) -> int:
        while True:
            left, right = x >> self.half, x & self.mask
            for i in reversed(range(ROUNDS)):
                left, right = right ^ self._round(left, i), left
            x = left << self.half | right
            if x < self.size:
                return x

    def after(self, x: int) -> int:
        return self._back((self._forth(x) + 1) % self.size)
