"""Text columns as flat numpy arrays: a batch is cut into blocks of whole texts,
and words are found and hashed for a block at once instead of text by text.

Peak memory follows the block size (or one text, if that is longer), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def strings(column: pa.Array) -> pa.Array:
    """The column as text; null is empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts with about `size` bytes each."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + size, "right")))
        yield start, stop
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts, with the end of the last."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same with one number per character."""
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=at[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), at


def runs(kind: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values; none crosses a bound."""
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[bounds] = edge[0] = edge[-1] = True
    cuts = np.flatnonzero(edge)
    return cuts[:-1], cuts[1:]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) <= n:
        n = max(n + 1, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running sums from which span_hash() reads the hash of any span in constant time."""
    _grow(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans: equal values give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64))


_WORD = np.zeros(256, np.uint8)
_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = 1
_WORD[128:] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case: their
    hashes, the number of words before each text (and in all), and their start bytes."""
    data = _LOWER[data]
    kind = _WORD[data]
    starts, ends = runs(kind, bounds)
    keep = kind[starts] == 1 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return span_hash(prefix_hash(data), starts, ends), np.searchsorted(starts, bounds), starts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every range on end."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    skip = np.cumsum(lengths) - lengths
    return np.repeat(starts - skip, lengths) + np.arange(total)
