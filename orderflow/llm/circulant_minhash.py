"""Links documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more,
and keeps the first document of everything that is linked, directly or through others.

Candidates come from circulant MinHash (C-MinHash): one permutation scatters the shingles over
a ring, and a second one, turned by one more place for each value, gives all values of a
signature. Documents that agree in a band of values are candidates, and every link is confirmed
on the full sets. Since only components are asked for, documents already known to belong
together are not compared again: each is first compared with one partner, which joins most
copies of a large group, and then only with those of its buckets that are still apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.flat import blocks, mix, prefix_hash, runs, span_hash, spread, strings, utf8
from orderflow.llm.storage import stored
from orderflow.operators.components import connected_components
from orderflow.operators.joins import hot_key_join

WIDTH, THRESHOLD = 3, 85
#: A pair at the threshold agrees in no band with a probability of (1 - 0.85**5)**26, 2 in 10 million.
BANDS, BAND = 26, 5
#: Documents, and shingles, on each side of a cell.
CELL, CELL_SHINGLES = 1024, 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, np.uint8)
_GAP[[9, 10, 11, 12, 13, 32]] = 1
_PLACES = mix(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles. Words end at white space, and A to Z
    count as lower case. A text of one or two words is one shingle; one without words has none."""
    data, bounds = utf8(column)
    data = _LOWER[data]
    gap = _GAP[data]
    starts, ends = runs(gap, bounds)
    word = gap[starts] == 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    words, at = span_hash(prefix_hash(data), starts, ends), np.searchsorted(starts, bounds)
    last = np.repeat(at[1:], np.diff(at))
    padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
    place = np.arange(len(words))
    mixed = sum(np.where(place + k < last, padded[k : k + len(words)] * _PLACES[k], np.uint64(0)) for k in range(WIDTH))
    hashes = mix(mixed)
    return [np.unique(hashes[a : max(b - WIDTH + 1, min(a + 1, b))]) for a, b in zip(at[:-1], at[1:])]


def _permute(ring: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 32-bit numbers."""
    ring = (ring ^ (ring >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    ring = (ring ^ (ring >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return ring ^ (ring >> np.uint32(16))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS * BAND MinHash values of each set; no set is empty."""
    at = np.cumsum([0] + [len(s) for s in sets])[:-1]
    ring = _permute((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x9E3779B9))
    return np.stack([np.minimum.reduceat(_permute(ring + np.uint32(turn)), at) for turn in range(BANDS * BAND)], 1)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    signs = signatures(sets).reshape(len(sets), BANDS, BAND)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signs.shape[:2])
    for k in range(BAND):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, k])
    return out


def _signed(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, bands) of every document; the last two are null without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = strings(batch["text"])
            for start, stop in blocks(column):
                sets = shingle_sets(column[start:stop])
                full = [s for s in sets if len(s)]
                bands = iter(_bands(full).view(np.int64)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][start:stop], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "content", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles long, content binary, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = strings(batch["text"])
            for start, stop in blocks(column):
                sets = [s.view(np.int64) for s in shingle_sets(column[start:stop])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(shingle, f"node {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (node, head) that are similar enough."""
    heads = sets.select(F.col("node").alias("head"), F.col("shingles").alias("other"))
    both = hot_key_join(pairs.select("node", "head"), heads, "head").join(sets, "node")
    common = F.size(F.array_intersect("shingles", "other"))
    return both.where(100 * common >= THRESHOLD * (F.size("shingles") + F.size("other") - common)).select("node", "head")


def _links(cell: pa.Table) -> pa.Table:
    """Links between the asking and the other documents of a cell that belong to different
    groups, as far as they join groups that no link before has joined."""
    cell = cell.combine_chunks()
    node, group, asks = cell["node"], cell["team"].to_pylist(), cell["asks"].to_numpy(zero_copy_only=False)
    lists = cell["shingles"].chunk(0) if len(cell) else pa.array([], pa.list_(pa.int64()))
    sets = [s.values.to_numpy() for s in lists]
    left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
    edges, leader = [], {g: g for g in group}

    def lead(g):
        while leader[g] != g:
            leader[g] = g = leader[leader[g]]
        return g

    if len(left) and len(right):
        size = np.array([len(sets[i]) for i in left])
        every = np.concatenate([sets[i] for i in left])
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(left)), size)[order]
        for j in right:
            first, last = np.searchsorted(every, sets[j]), np.searchsorted(every, sets[j], "right")
            common = np.bincount(owner[spread(first, last - first)], minlength=len(left))
            for i in left[100 * common >= THRESHOLD * (size + len(sets[j]) - common)]:
                a, b = lead(group[i]), lead(group[j])
                if a != b:
                    leader[a] = b
                    edges.append((i, j))
    take = lambda side: node.take(pa.array([e[side] for e in edges], pa.int64()))
    return pa.table([take(0), take(1)], ["node", "head"])


def _compared(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members (bucket, node, team, n_shingles) of a bucket that have different
    teams. All but the largest team ask; cells of bounded size hold a part of those that ask and
    a part of the whole bucket, so a large team is sent out once for each cell of others."""
    kind = members.schema["node"].dataType.simpleString()
    teams = members.groupBy("bucket", "team").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"))
    parts = lambda n, volume: F.greatest(F.ceil(n / CELL), F.ceil(volume / CELL_SHINGLES)).cast("int")
    buckets = teams.groupBy("bucket").agg(
        F.max(F.struct("n", "volume", "team")).alias("largest"), F.sum("n").alias("n"), F.sum("volume").alias("volume")).select(
        "bucket", F.col("largest.team").alias("largest"), parts(F.col("n"), F.col("volume")).alias("columns"),
        parts(F.col("n") - F.col("largest.n"), F.col("volume") - F.col("largest.volume")).alias("rows"))
    placed = members.join(buckets, "bucket")
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["bucket", "node", "team", "asks", "row", "column"]
    asking = placed.where("team != largest").withColumn("asks", F.lit(True)).withColumn("row", part("rows")).withColumn("column", each("columns"))
    others = placed.withColumn("asks", F.lit(False)).withColumn("column", part("columns")).withColumn("row", each("rows"))
    cells = asking.select(*columns).union(others.select(*columns)).join(sets, "node")
    return cells.groupBy("bucket", "row", "column").applyInArrow(_links, f"node {kind}, head {kind}")


def linked_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_shingles (distinct ones), component_id (the least doc_id
    that links lead to, its own included) and kept (whether that is its own).

    Null, empty and blank texts have no shingles and no links. Rows with the same doc_id are
    one document. A row without doc_id has no component_id and is kept. Other columns are ignored."""
    docs = docs.select(docs["doc_id"], docs[text].alias("text"))
    save = lambda df: stored(df, "links")
    signed = stored(_signed(docs), "signed")
    texts = stored(signed.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "contents")

    # Counting a bucket and picking its members share one shuffle.
    placed = texts.select("node", "n_shingles", F.explode("bands").alias("band")).repartition("band")
    # Buckets with the same members count once.
    members = placed.groupBy("band").agg(
        F.count("*").alias("n"), F.min("node").alias("head"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("n > 1").groupBy("n", "head", "x", "y").agg(F.min("band").alias("band"))
    placed = stored(placed.join(members.select("band", "n", "head"), "band"), "buckets")
    # A table of ids alone is small enough to be sent to the texts, where the buckets are not.
    nodes = stored(placed.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets = stored(_sets(docs.join(nodes, "doc_id", "left_semi")).distinct(), "sets")

    firsts = placed.where("head != node").groupBy("node").agg(F.min("head").alias("head"))
    joined = stored(connected_components(_confirmed(firsts, sets), save).toDF("node", "team"), "teams")
    teamed = placed.join(joined, "node", "left").withColumn("team", F.coalesce("team", "node"))
    apart = teamed.groupBy("band").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low != high").select("band")
    apart = stored(teamed.join(apart, "band"), "apart")
    pairs = apart.where("n = 2 and head != node").select("node", "head").distinct().join(firsts, ["node", "head"], "left_anti")
    rest = apart.where("n > 2").select(F.col("band").alias("bucket"), "node", "team", "n_shingles")
    links = joined.toDF("node", "head").union(_confirmed(pairs, sets)).union(_compared(rest, sets))

    components = connected_components(links, save).toDF("node", "component_id")
    contents = texts.select("content", "node").join(components, "node", "left").select(
        "content", F.coalesce("component_id", "node").alias("component_id"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(contents, "content", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))
