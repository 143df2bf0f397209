"""Finds licence texts with a generalised suffix automaton.

The automaton accepts every run of words of the licence templates. A document's words are
streamed through it once, which gives the longest template passage ending at each word
(matching statistics); long matches that follow each other in text and template are chained
into spans, and a span that covers enough of its template names the licence.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.flat import blocks, strings, utf8, words
from orderflow.llm.license_templates import PHRASES, TEMPLATES

#: Words of the shortest match that counts, words that a chain may skip, least share covered.
SHORTEST, GAP, COVERED = 6, 8, 0.25

SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])


def hashes_of(text: str) -> np.ndarray:
    data, bounds = utf8(pa.array([text]))
    return words(data, bounds)[0]


class SuffixAutomaton:
    """States for all runs of symbols in the added sequences, with where they end."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[str, int]]] = [set()]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The target of state by symbol, made to hold just the runs that end with state's."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, symbols: list[int]) -> None:
        last = 0
        for symbol in symbols:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, symbol)
                last = new

    def mark(self, name: str, symbols: list[int]) -> None:
        """Note where the runs of a sequence end. Adding a sequence splits states of earlier
        ones, so this comes after all are added."""
        state = 0
        for end, symbol in enumerate(symbols, 1):
            state = inner = self.next[state][symbol]
            while inner > 0:
                self.ends[inner].add((name, end))
                inner = self.link[inner]

    def matches(self, symbols: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each match of at least `shortest` symbols that can't go on."""
        state, length = 0, 0
        for at, symbol in enumerate(symbols):
            if symbol not in self.next[state]:
                if length >= shortest:
                    yield at, length, state
                while state and symbol not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
        if length >= shortest:
            yield len(symbols), length, state


@functools.cache
def templates() -> tuple[SuffixAutomaton, np.ndarray, dict[str, int]]:
    """The automaton, the sorted hashes of all words it knows, and each template's length."""
    hashed = {name: hashes_of(text) for name, text in TEMPLATES.items()}
    known = np.unique(np.concatenate([*hashed.values(), *map(hashes_of, PHRASES)]))
    automaton = SuffixAutomaton()
    numbered = {name: np.searchsorted(known, hashes).tolist() for name, hashes in hashed.items()}
    for symbols in numbered.values():
        automaton.add(symbols)
    for name, symbols in numbered.items():
        automaton.mark(name, symbols)
    return automaton, known, {name: len(h) for name, h in hashed.items()}


def chain(found: list[tuple[int, int, str, int]]) -> list[tuple[str, int, int, int]]:
    """Join matches (start, length, template, template start) that follow each other in the
    text and in their template into (template, first word, last word, words covered)."""
    open_spans: dict[str, list[int]] = {}
    done = []
    for start, length, name, at in sorted(found):
        span = open_spans.get(name)
        if span and start <= span[1] + GAP and span[2] < at + length and at >= span[3]:
            fresh = at + length - max(at, span[2])
            span[1], span[2], span[3], span[4] = start + length, at + length, at, span[4] + fresh
        else:
            if span:
                done.append((name, span[0], span[1] - 1, span[4]))
            open_spans[name] = [start, start + length, at + length, at, length]
    return done + [(name, s[0], s[1] - 1, s[4]) for name, s in open_spans.items()]


def spans_of(ids: np.ndarray) -> list[dict]:
    """The licence spans of one text; ids are word numbers, -1 for words no template has."""
    automaton, _, sizes = templates()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
    found = []
    for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= SHORTEST].tolist():
        for at, length, state in automaton.matches(ids[start:end].tolist(), SHORTEST):
            for name, last in automaton.ends[state]:
                found.append((start + at - length, length, name, last - length))
    return [{"label": name, "first_word": first, "last_word": last, "covered": min(1.0, n / sizes[name])}
            for name, first, last, n in chain(found) if n >= COVERED * sizes[name]]


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, n_words, n_base (places that name a licence), first_word
    and last_word (smallest and largest start of such a place, from 0), base_labels, labels
    (with those of covered templates), score and spans (array of label, first_word,
    last_word, covered).

    The score is the largest covered share of a template, raised half way to 1 if the text
    also names a licence. Null or empty texts have no words, labels or spans and score 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known, _ = templates()
        phrases = [(np.searchsorted(known, hashes_of(p)), label) for p, label in PHRASES.items()]
        for batch in batches:
            column = strings(batch.column(1))
            for start, stop in blocks(column):
                hashes, at, _ = words(*utf8(column[start:stop]))
                ids = np.searchsorted(known, hashes).clip(max=len(known) - 1)
                ids[known[ids] != hashes] = -1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], *_describe(ids, at, phrases)],
                    [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, spans array<struct<label string, first_word long, last_word long, covered double>>")


def _describe(ids: np.ndarray, at: np.ndarray, phrases: list) -> list[pa.Array]:
    """The columns of a block of texts; text i has the words at[i] to at[i + 1]."""
    n = len(at) - 1
    places: list[list[int]] = [[] for _ in range(n)]
    named: list[set[str]] = [set() for _ in range(n)]
    for phrase, label in phrases:
        start = np.flatnonzero(ids[: len(ids) - len(phrase) + 1] == phrase[0]) if len(ids) >= len(phrase) else ids[:0]
        for k, word in enumerate(phrase[1:], 1):
            start = start[ids[start + k] == word]
        text = np.searchsorted(at, start, "right") - 1
        inside = start + len(phrase) <= at[text + 1]
        for i, place in zip(text[inside].tolist(), (start - at[text])[inside].tolist()):
            places[i].append(place)
            named[i].add(label)
    spans = [spans_of(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    best = [max([s["covered"] for s in found], default=0.0) for found in spans]
    return [
        pa.array(np.diff(at)), pa.array(map(len, places), pa.int64()),
        pa.array([min(p, default=None) for p in places], pa.int64()),
        pa.array([max(p, default=None) for p in places], pa.int64()),
        pa.array([",".join(sorted(x)) for x in named]),
        pa.array([",".join(sorted(x | {s["label"] for s in found})) for x, found in zip(named, spans)]),
        pa.array([(1 + b) / 2 if x else b for x, b in zip(named, best)], pa.float64()),
        pa.array(spans, pa.list_(SPAN)),
    ]
