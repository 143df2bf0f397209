"""Finds all pairs of texts whose sets of five-word shingles have a Jaccard similarity of
0.8 or more, and the groups that such pairs form.

Exact copies count as one text. Texts that share a band of MinHash values are candidates.
Their MinHash values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance (BayesLSH);
the pairs left are verified on their shingles. Pairs are compared in cells of bounded size
and only counts and links to a group's head leave a cell, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.flat import blocks, mix, prefix_hash, span_hash, strings, utf8, words
from orderflow.llm.storage import stored
from orderflow.operators.components import connected_components

WIDTH, THRESHOLD = 5, 0.8
#: MinHash values, how many make a band, and how many are compared at a time. A pair at the
#: threshold shares no band with a probability of (1 - 0.8**4)**24, about 3 in a million.
HASHES, BAND, STEP = 96, 4, 16
TOLERANCE = 1e-6
#: Texts that are compared with each other at once.
CELL = 400

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)).astype(np.uint32)
_PLACES = mix(np.arange(2001, 2001 + WIDTH, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, where each text's begin (with the end of the last), and a hash
    of each text's words. A text of one to four words is one shingle; case does not count."""
    hashes, at, _ = words(*utf8(pc.utf8_lower(column)))
    ends = np.repeat(at[1:], np.diff(at))
    place = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(WIDTH, np.uint64)])
    mixed = sum(np.where(place + k < ends, padded[k : k + len(hashes)] * _PLACES[k], np.uint64(0)) for k in range(WIDTH))
    first = np.zeros(len(hashes) + 1, bool)
    first[at] = True
    whole = (place + WIDTH <= ends) | first[:-1]
    before = np.concatenate([[0], np.cumsum(whole)])
    return mix(mixed[whole]), before[at], span_hash(prefix_hash(hashes), at[:-1], at[1:])


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values, a row per text; every text has a shingle."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * m + o, at[:-1]) for m, o in zip(_MULTIPLIERS, _OFFSETS)], 1)


def _banded(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, text_key, bands) of every document; bands is empty without words, and
    null without text. Texts without words have a hash of their bytes as text_key."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = strings(batch.column(2))
            for start, stop in blocks(column):
                hashes, at, keys = shingles(column[start:stop])
                full = np.diff(at) > 0
                data, byte_at = utf8(column[start:stop])
                wordless = np.flatnonzero(~full & (np.diff(byte_at) > 0))
                for i in wordless.tolist():
                    digest = hashlib.blake2b(data[byte_at[i] : byte_at[i + 1]].tobytes(), digest_size=8).digest()
                    keys[i] = int.from_bytes(digest)
                values = np.zeros((0, HASHES // BAND), np.uint64)
                if full.any():
                    signs = signatures(hashes, np.append(at[:-1][full], at[-1])).reshape(-1, HASHES // BAND, BAND)
                    values = np.arange(1, HASHES // BAND + 1, dtype=np.uint64)[None, :]
                    for k in range(BAND):
                        values = mix(values * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, k])
                offsets = np.concatenate([[0], np.cumsum(full)]) * (HASHES // BAND)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets.astype(np.int32), mask=np.append(np.diff(byte_at) == 0, False)), pa.array(values.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], batch.column(1)[start:stop], pa.array(keys.view(np.int64)), lists],
                    ["doc_id", "row_key", "text_key", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(band, f"doc_id {kind}, row_key long, text_key long, bands array<long>")


def _least_matches() -> list[int]:
    """By values compared: the fewest that must agree for a pair to stay. With a uniform
    prior, P(similarity >= t | m of n agree) is P(Binomial(n + 1, t) <= m)."""
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < TOLERANCE:
            m += 1
            total += math.comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i from left and j from right, i before j if both come from the same,
    of the sets whose similarity reaches the threshold. Sets are sorted and not empty."""
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    signs = signatures(np.concatenate(sets), at)
    same = left is right
    matches = (signs[left][:, None, :STEP] == signs[right][None, :, :STEP]).sum(2, dtype=np.uint8)
    i, j = np.nonzero(matches >= _least_matches()[0])
    if same:
        i, j = i[i < j], j[i < j]
    agree = matches[i, j].astype(int)
    i, j = left[i], right[j]
    for step, least in enumerate(_least_matches()[1:], 1):
        part = slice(step * STEP, (step + 1) * STEP)
        agree = agree + (signs[i, part] == signs[j, part]).sum(1)
        i, j, agree = i[agree >= least], j[agree >= least], agree[agree >= least]
    if not len(i):
        return i, j
    used, rows = np.unique(np.concatenate([i, j])), np.zeros(len(sets), np.int64)
    rows[used] = np.arange(len(used))
    sizes = np.array([len(sets[u]) for u in used])
    _, column, count = np.unique(np.concatenate([sets[u] for u in used]), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(used)), sizes), count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    row, both = row[shared], np.zeros((len(used), len(used)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        grid = np.zeros((len(used), 2048), np.float32)
        grid[row[a:b], column[a:b] - start] = 1
        both += grid @ grid.T
    i_row, j_row = rows[i], rows[j]
    common = both[i_row, j_row]
    real = common >= THRESHOLD * (sizes[i_row] + sizes[j_row] - common) - 1e-4
    return i[real], j[real]


def _links(cells: DataFrame) -> DataFrame:
    """(text_key, links, head) per text and cell: the documents it is linked to there, and the
    least text of its group there."""

    def compare(rows: pa.Table) -> pa.Table:
        keys, first = np.unique(rows["text_key"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(first))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for chunk in rows["shingles"].chunks for s in chunk]
        side, every = rows["second"].to_numpy(zero_copy_only=False), np.arange(len(keys))
        left, right = (every[~side], every[side]) if rows["crossed"][0].as_py() else (every, None)
        right = left if right is None else right
        copies, links, head = rows["copies"].to_numpy(), np.zeros(len(keys), np.int64), every.copy()
        if len(left) and len(right):
            i, j = similar_pairs(sets, left, right)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while True:
                least = np.minimum(head[i], head[j])
                new = head.copy()
                np.minimum.at(new, i, least)
                np.minimum.at(new, j, least)
                new = new[new]
                if (new == head).all():
                    break
                head = new
        linked = links > 0
        return pa.table({"text_key": keys[linked], "links": links[linked], "head": keys[head[linked]]})

    return cells.groupBy("cell").applyInArrow(compare, "text_key long, links long, head long")


def _with_shingles(docs: DataFrame) -> DataFrame:
    columns = [c for c in docs.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, kept = strings(batch.column("text")), [batch.column(c) for c in columns]
            for start, stop in blocks(column):
                hashes, at, _ = shingles(column[start:stop])
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([*(c[start:stop] for c in kept), pa.array(sets, pa.binary())], [*columns, "shingles"])

    return docs.mapInArrow(add, docs.select(*columns).schema.add("shingles", "binary"))


def similarity_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, row_key (a hash of doc_id and text), group_id (the
    least doc_id of its group, its own if it has no partner), n_links (documents with the
    same or a similar text, itself not counted) and first (true for one text of each group).

    Null and empty texts have no partners; texts without letters and digits have only exact
    copies as partners. Repeated rows are copies."""
    docs = docs.select(docs["doc_id"], docs[text].alias("text"))
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    banded = stored(_banded(docs), "bands")
    texts = banded.where("bands is not null").groupBy("text_key").agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = stored(texts, "texts")

    placed = texts.select("text_key", F.explode("bands").alias("band"))
    heads = placed.groupBy("band").agg(F.min("text_key").alias("head"), F.count("*").alias("n")).where("n > 1")
    save = lambda df: stored(df, "links")
    candidates = connected_components(placed.join(heads, "band").select("text_key", "head"), save)
    candidates = stored(candidates, "candidates").toDF("text_key", "component")

    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    n_cells = max(1, -(-2 * candidates.count() // CELL))
    parts = F.ceil(F.col("size") / CELL).cast("int")
    dealt = candidates.join(sizes, "component").join(texts.drop("bands"), "text_key").withColumn(
        "part", F.pmod(F.xxhash64("text_key"), parts).cast("int"))
    found = docs.join(dealt, "row_key").drop("doc_id").withColumn("parts", parts)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    cells = _with_shingles(found.select("text_key", "copies", "component", "part", "parts", "text")).withColumn(
        "other", other).select(
        "text_key", "copies", "shingles", (low != high).alias("crossed"), (F.col("part") == high).alias("second"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(n_cells))).otherwise(
            F.xxhash64("component", low, high)).alias("cell"))
    links = stored(_links(cells), "links")

    groups = connected_components(links.select("text_key", "head"), save).toDF("text_key", "head")
    linked = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    described = banded.select("doc_id", "row_key", "text_key", F.col("bands").isNotNull().alias("worded")).join(
        texts.select("text_key", "copies"), "text_key", "left").join(linked, "text_key", "left").join(
        groups, "text_key", "left")
    described = stored(described.select(
        "doc_id", "row_key", F.when(F.col("worded"), F.coalesce("head", "text_key")).alias("head"),
        F.when(F.col("worded"), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links")),
        "groups")
    least = described.where("head is not null").groupBy("head").agg(
        F.min("doc_id").alias("group_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("one"))
    return described.join(least, "head", "left").select(
        "doc_id", "row_key", F.coalesce("group_id", "doc_id").alias("group_id"), "n_links",
        F.coalesce(F.col("one.row_key") == F.col("row_key"), F.lit(True)).alias("first"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of docs without those that repeat or resemble an earlier one: of each group,
    the text of its least doc_id stays."""
    kept = similarity_groups(docs).where("first").select("row_key").distinct()
    # The row as one value, so that its columns may have any name.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return keyed.join(kept, "row_key", "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("row.*")
