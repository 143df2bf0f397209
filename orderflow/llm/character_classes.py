"""Letters, numbers, white space and the rest, for every Unicode character."""

from __future__ import annotations

import functools

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def classes() -> np.ndarray:
    """The class of each code point, as Unicode defines the properties L, N and White_Space."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, (i for i in range(0x110000) if not 0xD800 <= i < 0xE000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.findall(pattern, every):
            kinds[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def split_contractions(points: np.ndarray, kind: np.ndarray, cut: np.ndarray, first: np.ndarray) -> None:
    """Move the cuts so that an apostrophe keeps a contraction's letters and the letters
    after them stand apart. `cut` marks where pieces start, `first` where texts do."""
    quote = np.flatnonzero((points == 39) & cut[:-1])
    quote = quote[quote + 1 < len(points)]
    quote = quote[cut[quote + 1] & ~first[quote + 1] & (kind[quote + 1] == LETTER)]
    after = np.append(points, [0, 0])
    for letters in CONTRACTIONS:
        match = quote[np.all([after[quote + 1 + k] == ord(c) for k, c in enumerate(letters)], axis=0)]
        match = match[~first[match + len(letters)]] if len(letters) == 2 else match
        cut[match + 1] = False
        cut[match + 1 + len(letters)] = True
        quote = np.setdiff1d(quote, match, assume_unique=True)
