"""Linked copies, hard negatives and the Merkle manifest against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm.circulant_minhash import linked_documents
from orderflow.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums
from orderflow.llm.merkle_manifest import manifest, row_digest


# ---- linked copies -------------------------------------------------------------

def _edited(words, share, rng):
    return [rng.choice("xyzuvw") * 3 if rng.random() < share else w for w in words]


def _linked(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    head = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and head[a] != head[b]:
                low, high = sorted((head[a], head[b]))
                head = {doc: low if h == high else h for doc, h in head.items()}
    return {doc: (len(sets[doc]), head[doc], head[doc] == doc) for doc in sets}


def test_linked_documents_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, t) for i, t in enumerate([None, "", " \n ", "one", "ONE", "one two", "*** !!!", "*** !!!", "Ärger ÄRGER x", "word " * 50_000])]
    # Made-up texts: groups of near copies around the threshold, and a long chain of them.
    for _ in range(25):
        base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(3, 150))]
        rows += [(len(rows) + k, " ".join(_edited(base, share, rng))) for k, share in enumerate((0, 0, 0.01, 0.02, 0.03, 0.05))]
        for _ in range(4):
            base = _edited(base, 0.015, rng)
            rows.append((len(rows), "\t".join(base)))
    docs = spark.createDataFrame([(d, t, "own", 1) for d, t in rows], "doc_id long, text string, node string, bands int")
    got = {r.doc_id: tuple(r)[1:] for r in linked_documents(docs).collect()}
    assert got == _linked(rows)
    assert 40 < len({c for _, c, _ in got.values()}) < len(rows) - 60


def test_linked_documents_odd_rows(spark):
    schema = "doc_id long, text string"
    assert linked_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, "A B C D")]
    got = sorted(map(tuple, linked_documents(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(4, 2, 4, True), (4, 2, 4, True), (7, 2, 4, False), (None, 2, None, True), (None, 2, None, True)]


# ---- hard negatives ------------------------------------------------------------

def test_subset_sums_give_inner_products():
    rng = np.random.default_rng(1)
    for bound in (3, 300, 70_000):
        anchors, rows = rng.integers(-bound, bound, (5, 16)), rng.integers(-bound, bound, (9, 16))
        depth = int(bound).bit_length() + 1
        assert (scores(subset_sums(anchors), bit_planes(rows, depth)) == rows @ anchors.T).all()


def _mined(rows):
    rows = sorted((i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows)
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = lambda v: sum(a * b for a, b in zip(vector, v))
        ranked = sorted((-score(v), i, lab) for i, lab, v in rows)
        for best, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [(i, -s) for s, i, lab in ranked if lab != label and -50 * best <= -100 * s <= -95 * best][:3]
            out |= {(anchor, positive, k, i, -best, s) for k, (i, s) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("spread", [0.1, 40.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(4, 11))
    rows = [(i, int(rng.integers(3)), (spread * (centre[i % 4] + rng.normal(size=11))).astype(np.float32).tolist()) for i in range(300)]
    # One vector under many ids gives ties.
    rows += [(i, i % 3, rows[10][2]) for i in range(300, 340)]
    odd = [(400, None, rows[0][2]), (410, 1, None), (420, 1, [None] * 11), (430, 1, [float("nan")] * 11),
           (440, 1, [float("inf")] * 11), (450, 1, [1e30] * 11), (None, 1, rows[0][2]), rows[10]]
    data = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string")
    got = [tuple(r) for r in mine_hard_negatives(data, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _mined(rows) and len(got) > 100
    assert mine_hard_negatives(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0


# ---- manifest -------------------------------------------------------------------

def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_over_several_pages(spark):
    """One tree spans three pages, and others have one to five rows."""
    lang = lambda i: "en" if i < 9001 else [None, "", "de", "日本", "fr"][min(i - 9001, 4)]
    rows = [(i, lang(i), None if i % 5 == 0 else f"täxt {i % 100}") for i in range(9009)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit(1))
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text"))
    # Small tables are otherwise sorted in one range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = manifest(docs, ["doc_id", "text"], received=row_digest(["doc_id", changed])).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    groups = {}
    for doc, group, text in rows:
        groups.setdefault(group, []).append(_leaf(doc, text))
    subroots = {g: _root(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root = _root(list(subroots.values()))
    assert len(got) == len(rows)
    for row in got:
        _, group, text = rows[row.doc_id]
        assert (row.leaf, row.subroot, row.root) == (_leaf(row.doc_id, text), subroots[group], root)
        assert (row.folded == root) == (row.doc_id % 3 != 0)
    # The first row stands on the left of every sibling.
    node = got[[r.doc_id for r in got].index(0)]
    folded = node.leaf
    for sibling in node.proof[:14]:
        folded = _digest(folded, sibling)
    assert folded == subroots["en"]


def test_manifest_odd_rows(spark):
    schema = "doc_id long, lang string, text string"
    assert manifest(spark.createDataFrame([], schema), ["text"]).count() == 0
    alone = manifest(spark.createDataFrame([(None, None, None)], schema), ["doc_id", "text"]).collect()
    assert [tuple(r) for r in alone] == [(None, _digest("--"), _digest("--"), _digest("--"), [], _digest("--"))]
    twice = manifest(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y")], schema), ["text"]).collect()
    assert len(twice) == 3 and all(r.folded == r.root for r in twice)
