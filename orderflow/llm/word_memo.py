"""Word-wise token ids: each distinct word is encoded once and then looked up by its hash."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from orderflow.llm.flat import spread


class WordMemo:
    """Maps word hashes to token ids below 65,536. It forgets all words when it holds
    `most` of them, so its memory is bounded; forgotten words are encoded again."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.used = np.zeros(1 << 16, np.uint16), 0
        self.start, self.length = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _add(self, hashes: list[int], words: list[str]) -> None:
        found = self.encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, total = len(self.known), int(lengths.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while n + len(found) > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        self.pool[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint16, total)
        self.start[n : n + len(found)] = self.used + np.cumsum(lengths) - lengths
        self.length[n : n + len(found)] = lengths
        self.used += total
        self.known.update(zip(hashes, range(n, n + len(hashes))))

    def ids(self, hashes: np.ndarray, word: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words on end, and how many each word has. word(i) is the i-th word."""
        codes, distinct = pd.factorize(hashes)
        distinct = distinct.tolist()
        if len(self.known) + len(distinct) > self.most:
            self._clear()
        new = [i for i, h in enumerate(distinct) if h not in self.known]
        if new:
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._add([distinct[i] for i in new], [word(i) for i in first[new].tolist()])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[codes]
        lengths = self.length[at]
        return self.pool[spread(self.start[at], lengths)], lengths
