"""Repeated passages and similar texts against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import cut_repeated_passages
from orderflow.llm import similarity_join, substring_dedup
from orderflow.llm.suffix_array import common_prefixes, repeated_starts, suffix_array

SCHEMA = "doc_id long, text string, source string, spans string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = _words(rng, 120)
    rows = [(i, f"{_words(rng, 60)} {shared} {_words(rng, 60)}") for i in range(12)]
    base = _words(rng, 200).split()
    for i in range(20, 40):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(200)] = _words(rng, 1)
        rows.append((i, " ".join(near)))
    rows += [(50, "ab " * 500), (51, rows[0][1]), (51, rows[0][1]), (52, None), (53, ""), (None, _words(rng, 90)), (54, "x\0" * 300),
             (55, "one two"), (56, "One, two!")]
    return [(d, t, None, "kept") for d, t in rows]


def test_suffixes_and_prefixes():
    parts = [b"banana", b"", b"ananas", b"banana"]
    data, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    suffix = {a + k: p[k:] for a, p in zip(bounds, parts) for k in range(len(p))}
    order = suffix_array(data, bounds)
    assert [suffix[i] for i in order.tolist()] == sorted(suffix.values())
    shared = common_prefixes(data, bounds, order)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
        x, y = suffix[a], suffix[b]
        assert shared[b] == next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y)))
    assert repeated_starts(data, bounds, 6).tolist() == [True] + [False] * 11 + [True] + [False] * 5


@pytest.mark.parametrize("together, length", [(1000, substring_dedup.LENGTH), (3, substring_dedup.LENGTH), (1000, 100), (3, 100)])
def test_removed_bytes(spark, texts, monkeypatch, together, length):
    monkeypatch.setattr(substring_dedup, "TOGETHER", together)
    body = [(t or "").encode() for _, t, *_ in texts]
    seen = Counter(b[i : i + length] for b in body for i in range(len(b) - length + 1))
    want = Counter()
    for (doc, *_), b in zip(texts, body):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[doc, len(b), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = substring_dedup.remove_repeated(spark.createDataFrame(texts, SCHEMA).repartition(5), length=length)
    assert got.columns[:4] == ["doc_id", "text", "source", "spans"]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()) == want


@pytest.mark.parametrize("cell", [400, 6])
def test_similar_texts(spark, texts, monkeypatch, cell):
    monkeypatch.setattr(similarity_join, "CELL", cell)
    sets = []
    for _, text, *_ in texts:
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, head = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = head[i], head[j]
                head = [new if h == old else h for h in head]
    least = {h: min((texts[i][0] for i in range(len(texts)) if head[i] == h and texts[i][0] is not None), default=None) for h in set(head)}
    want = Counter((row[0], least[h], n) for row, h, n in zip(texts, head, links))
    docs = spark.createDataFrame(texts, SCHEMA)
    got = similarity_join.similarity_groups(docs)
    assert Counter((r.doc_id, r.group_id, r.n_links) for r in got.collect()) == want
    kept = similarity_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(head))


def test_short_words_make_a_passage(spark):
    rng = random.Random(7)
    shared = " ".join(rng.choices("abcdefghij", k=51))
    rows = [(i, f"{_words(rng, 40)}{i} {shared} {i}{_words(rng, 40)}") for i in range(3)]
    kept = cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t.replace(f" {shared} ", "") for i, t in rows}


def test_copies_without_words(spark):
    rows = [(1, "*** !!! ***"), (2, "*** !!! ***"), (3, "*** !!!"), (4, ""), (5, ""), (6, None), (7, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.group_id, r.n_links) for r in similarity_join.similarity_groups(docs).collect()}
    assert got == {1: (1, 1), 2: (1, 1), **{i: (i, 0) for i in range(3, 8)}}
    assert {r.doc_id for r in similarity_join.keep_one_of_each(docs).collect()} == {1, 3, 4, 5, 6, 7}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeated(none).count() == 0
    assert similarity_join.similarity_groups(none).count() == 0
