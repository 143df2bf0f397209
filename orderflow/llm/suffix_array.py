"""Suffix arrays and common prefixes of many strings at once, in numpy.

The strings lie on end in one array of bytes; suffixes end where their string ends.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 7


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by Larsson and Sadakane's refinement.

    Suffixes are first sorted by SYMBOLS bytes; groups that are still equal are then sorted
    by the ranks of what follows, twice as far each time. An end sorts before every byte,
    and ends sort by their string."""
    n = len(data)
    string = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][string] - np.arange(n)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(SYMBOLS, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(SYMBOLS):
        key = key << np.uint64(9) | np.where(left > k, padded[k : k + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    head = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if n else np.zeros(0, bool)
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    slots = np.flatnonzero(~(head & np.append(head[1:], True)))
    step = SYMBOLS
    while len(slots):
        at = order[slots]
        after = np.where(left[at] > step, rank[np.minimum(at + step, n - 1)] + len(bounds), string[at])
        group = rank[at]
        place = np.argsort(group * (n + len(bounds)) + after, kind="stable")
        at, group, after = at[place], group[place], after[place]
        order[slots] = at
        head = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        rank[at] = np.maximum.accumulate(np.where(head, slots, 0))
        slots = slots[~(head & np.append(head[1:], True))]
        step *= 2
    return order


def common_prefixes(data: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position in order of the text, how many bytes its suffix shares with the one
    before it in the suffix array (0 for the first).

    By Kasai's rule this length falls by at most one from a position to the next, and by
    exactly one if the bytes before both suffixes agree; only the others are compared."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    starts = np.zeros(n, bool)
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    end = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(n)
    follows = (before > 0) & ~starts & ~starts[before]
    follows[follows] = data[place[follows] - 1] == data[before[follows] - 1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    todo = np.flatnonzero(before[heads] >= 0)
    width = 16
    while len(todo):
        a, b = heads[todo] + shared[todo], before[heads[todo]] + shared[todo]
        room = np.minimum(end[heads[todo]] - a, end[before[heads[todo]]] - b)
        steps = np.arange(width)
        same = data[np.minimum(a[:, None] + steps, n - 1)] == data[np.minimum(b[:, None] + steps, n - 1)]
        same &= steps < room[:, None]
        run = np.where(same.all(1), width, np.argmin(same, 1))
        shared[todo] += run
        todo = todo[run == width]
    lengths = np.zeros(n, np.int64)
    lengths[heads] = shared
    last = np.maximum.accumulate(np.where(follows, 0, place))
    return np.maximum(lengths[last] - (place - last), 0)


def repeated_starts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the `length` bytes from each position on, within its string, also start elsewhere."""
    if not len(data):
        return np.zeros(0, bool)
    order = suffix_array(data, bounds)
    shared = common_prefixes(data, bounds, order)
    repeated = shared >= length
    repeated[order[:-1]] |= shared[order[1:]] >= length
    return repeated
