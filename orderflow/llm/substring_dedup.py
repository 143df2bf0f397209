"""Removes every byte that is covered by a string of `length` bytes found elsewhere too.

Each window of `length` bytes is filed under the least hash of its shorter parts, which
equal windows share. Only text whose hash occurs twice can repeat. If it does so in one
document alone, it is judged there; else it is cut out, with the windows' full bytes, and
brought together by that hash into shards. A shard's
suffix array and common prefixes show which windows repeat. Where one hash fills several
shards, their windows are merged by binary search in each other's sorted fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.flat import prefix_hash, span_hash, spread, strings, utf8
from orderflow.llm.storage import stored
from orderflow.llm.suffix_array import repeated_starts

LENGTH, GRAM = 400, 128
#: Passages in a shard, and documents with one hash whose passages stay in one shard.
PASSAGES, TOGETHER = 2000, 1000
#: The column `runs` in order, with runs that touch or overlap made one.
TOUCHING = """
    aggregate(array_sort(runs), cast(array() as array<struct<first: bigint, last: bigint>>), (done, run) ->
        if(run.first <= try_element_at(done, -1).last,
           concat(slice(done, 1, size(done) - 1),
                  array(named_struct('first', done[size(done) - 1].first,
                                     'last', greatest(done[size(done) - 1].last, run.last)))),
           concat(done, array(run))))"""


def _part(length: int) -> int:
    """The bytes in a part of a window: GRAM, or half a short window."""
    return max(1, min(GRAM, length // 2))


def _filed(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The least part's hash, first window and number of windows of each run of windows
    that are filed under the same hash, and the hashes of all parts. The text has at least
    `length` bytes."""
    part = _part(length)
    in_window = length - part + 1
    starts = np.arange(len(text) - part + 1)
    parts = span_hash(prefix_hash(text), starts, starts + part)
    rows = -(-len(parts) // in_window)
    padded = np.full(rows * in_window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(parts)] = parts
    padded = padded.reshape(rows, in_window)
    forth = np.minimum.accumulate(padded, 1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(back[: len(text) - length + 1], forth[in_window - 1 : len(parts)])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, len(least))), parts


def _texts(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data, at = utf8(strings(column))
    for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        if end - start >= length:
            yield i, data[start:end]


def _hashes(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, part, times): the hashes each text's windows are filed under, and 2 if the
    text holds that part more than once, else 1."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for i, text in _texts(batch.column(1), length):
                least, _, _, parts = _filed(text, length)
                least, times = np.unique(least, return_counts=True)
                low = np.sort(parts[parts <= least[-1]])
                times = np.maximum(times, np.searchsorted(low, least, "right") - np.searchsorted(low, least))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(least), keys[i])), pa.array(least.view(np.int64)), pa.array(np.minimum(times, 2))],
                    ["row_key", "part", "times"])

    return docs.select("row_key", "text").mapInArrow(_gathered(read), "row_key long, part long, times long")


def _gathered(read):
    """The same batches, joined to fewer larger ones."""

    def run(batches):
        held, rows = [], 0
        for batch in read(batches):
            held.append(batch)
            rows += batch.nbytes
            if rows > 1 << 22:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _passages(found: DataFrame, length: int) -> DataFrame:
    """The runs of windows filed under the hashes in `parts`, which also has their shards:
    row_key, at (first byte), part, shard, shards, windows, passage (a hash of the bytes) and
    bytes, which are null where the task has given them before. Where `shards` is 0, the rows
    are the runs that repeat within their text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[tuple[int, int]] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for i, text in _texts(batch.column(1), length):
                wanted = batch.column(2)[i].values
                names = wanted.field("part").to_numpy().view(np.uint64)
                order = np.argsort(names)
                names, shards, shard = names[order], wanted.field("shards").to_numpy()[order], wanted.field("shard").to_numpy()[order]
                least, first, windows, _ = _filed(text, length)
                number = np.searchsorted(names, least).clip(max=len(names) - 1)
                keep = names[number] == least
                own = keep & (shards[number] == 0)
                alone = _within(text, first[own], windows[own], length)
                least, first, windows, number = (x[keep & ~own] for x in (least, first, windows, number))
                ends = first + windows + length - 1
                marks = span_hash(prefix_hash(text), first, ends)
                bodies = []
                for name, start, end in zip(zip(least.tolist(), marks.tolist()), first.tolist(), ends.tolist()):
                    bodies.append(None if name in given else text[start:end].tobytes())
                    given.add(name)
                none = np.zeros(len(alone), np.int64)
                join = lambda x, y: pa.array(np.concatenate([x, y]).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first) + len(alone), keys[i])), join(first, alone[:, 0]),
                     join(least.view(np.int64), none), join(shard[number], none), join(shards[number], none),
                     join(windows, alone[:, 1] - alone[:, 0]), join(marks.view(np.int64), none),
                     pa.array(bodies + [None] * len(alone), pa.binary())],
                    ["row_key", "at", "part", "shard", "shards", "windows", "passage", "bytes"])

    return found.select("row_key", "text", "parts").mapInArrow(
        _gathered(read), "row_key long, at long, part long, shard long, shards long, windows long, passage long, bytes binary")


def _within(text: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Starts and ends of the runs of these windows that repeat among themselves."""
    if not len(first):
        return np.zeros((0, 2), np.int64)
    sizes = windows + length - 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    repeated = repeated_starts(text[spread(first, sizes)], bounds, length)
    return np.concatenate([_runs(repeated[a:b]) + at for a, b, at in zip(bounds[:-1], bounds[1:], first)])


def _runs(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, a row each."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def _table_of(rows: pa.Table, runs: list[np.ndarray]) -> pa.Table:
    which = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    pairs = np.concatenate([*runs, np.zeros((0, 2), np.int64)])
    picked = rows.select(["part", "passage"]).take(pa.array(which))
    return pa.table({"part": picked["part"], "passage": picked["passage"], "first": pairs[:, 0], "last": pairs[:, 1]})


def _in_shard(rows: pa.Table, length: int) -> pa.Table:
    """Runs of windows that repeat within the shard."""
    _, first = np.unique(rows["passage"].to_numpy(), return_index=True)
    rows = rows.take(pa.array(first))
    bodies = rows["bytes"].combine_chunks().cast(pa.large_binary())
    data, bounds = utf8(bodies.view(pa.large_string()))
    repeated = repeated_starts(data, bounds, length)
    return _table_of(rows, [_runs(repeated[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])


def _fingerprints(passages: DataFrame, length: int) -> DataFrame:
    """The windows' fingerprints with their place, dealt to as many ranges as their hash has
    shards. The range follows from where the least part stands in the window, which is alike
    in equal windows, so neighbours mostly stay together."""
    part = _part(length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint8)
                sums, starts = prefix_hash(text), np.arange(len(text) - part + 1)
                place = starts[: len(text) - length + 1]
                marks = span_hash(sums, place, place + length)
                least = np.int64(batch.column(0)[i].as_py()).view(np.uint64)
                held = np.flatnonzero(span_hash(sums, starts, starts + part) == least)
                ranges = (held[np.searchsorted(held, place)] - place) * batch.column(3)[i].as_py() // (length - part + 1)
                order = np.lexsort((place, ranges))
                names, first = np.unique(ranges[order], return_index=True)
                split = lambda x: pa.array([p.tobytes() for p in np.split(x[order], first[1:])], pa.binary())
                same = lambda c: pa.array([batch.column(c)[i].as_py()] * len(names), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [same(0), same(1), pa.array(names), split(marks), split(place)],
                    ["part", "passage", "range", "marks", "places"])

    return passages.select("part", "passage", "bytes", "shards").mapInArrow(
        _gathered(read), "part long, passage long, range long, marks binary, places binary")


def _across_shards(rows: pa.Table) -> pa.Table:
    """Runs of windows whose fingerprint another passage of the range has too."""
    marks = [np.frombuffer(b.as_buffer(), np.uint64) for c in rows["marks"].chunks for b in c]
    places = [np.frombuffer(b.as_buffer(), np.int64) for c in rows["places"].chunks for b in c]
    every = np.sort(np.concatenate(marks))
    runs = []
    for own, at in zip(marks, places):
        repeated = at[np.searchsorted(every, own, "right") - np.searchsorted(every, own) > 1]
        breaks = np.flatnonzero(np.diff(repeated) != 1) + 1
        runs.append(np.array([(r[0], r[-1] + 1) for r in np.split(repeated, breaks) if len(r)], np.int64).reshape(-1, 2))
    return _table_of(rows, runs)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row_key, spans) of the texts that have repeated bytes; spans are (first, last) byte
    ranges, last not included, that may overlap. docs has row_key and text."""
    filed = stored(_hashes(docs, length), "parts")
    often = filed.groupBy("part").agg(F.count("*").alias("texts"), F.max("times").alias("times")).where("texts > 1 or times > 1")
    n_shards = F.lit(max(1, filed.count() // PASSAGES))
    dealt = often.select("part", F.pmod(F.xxhash64("part"), n_shards).alias("shard"),
                         F.when(F.col("texts") == 1, 0).otherwise(F.ceil(F.col("texts") / TOGETHER)).cast("long").alias("shards"))
    parts = filed.join(dealt, "part").groupBy("row_key").agg(F.collect_set(F.struct("part", "shard", "shards")).alias("parts"))
    passages = stored(_passages(docs.join(parts, "row_key"), length), "passages")

    schema = "part long, passage long, first long, last long"
    bodies = passages.where("bytes is not null")
    shard = F.when(F.col("shards") == 1, F.col("shard")).otherwise(F.xxhash64("part", F.pmod("passage", "shards")))
    inside = bodies.select("part", "passage", "bytes", shard.alias("shard")).groupBy("shard").applyInArrow(
        lambda rows: _in_shard(rows, length), schema)
    once = bodies.where("shards > 1").dropDuplicates(["part", "passage"])
    across = _fingerprints(once, length).groupBy("part", "range").applyInArrow(_across_shards, schema)
    shared = passages.where("shards > 0").select("row_key", "at", "part", "passage", "windows")
    copies = shared.groupBy("part", "passage").agg(F.count("*").alias("times"), F.max("windows").alias("last")).where(
        "times > 1").select("part", "passage", F.lit(0).cast("long").alias("first"), "last")
    repeated = copies.unionByName(inside).unionByName(across).groupBy("part", "passage").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")).withColumn("runs", F.expr(TOUCHING))
    alone = passages.where("shards = 0").select(
        "row_key", "at", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("windows").alias("last"))).alias("runs"))
    spans = shared.join(repeated, ["part", "passage"]).select("row_key", "at", "runs").unionByName(alone)
    placed = F.transform("runs", lambda run: F.struct(
        (F.col("at") + run["first"]).alias("first"), (F.col("at") + run["last"] + (length - 1)).alias("last")))
    return spans.groupBy("row_key").agg(F.flatten(F.collect_list(placed)).alias("spans"))


def _merged(spans: pa.Array | None, size: int) -> np.ndarray:
    """Disjoint ranges in order, a row each."""
    edges = np.zeros(size + 1, np.int64)
    if spans is not None:
        np.add.at(edges, spans.field("first").to_numpy(), 1)
        np.add.at(edges, spans.field("last").to_numpy(), -1)
    return _runs(np.cumsum(edges[:-1]) > 0)


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """All columns of docs, with repeated bytes taken out of the text, and n_bytes (before),
    n_removed, n_spans (runs taken out) and kept_sha256 (of the bytes left).

    Windows are judged on the text as it came in, never across texts. Null stays null and
    counts as empty. Texts under `length` bytes stay. A character that loses some of its bytes
    is dropped from the text; the digest is of the exact bytes. Columns of docs with the names of
    new ones give way to them."""
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    keyed = docs.withColumn("_row_key", F.xxhash64(*[c for c in ("doc_id", text) if c in docs.columns]))
    spans = repeated_spans(keyed.select(F.col("_row_key").alias("row_key"), F.col(text).alias("text")), length)
    joined = keyed.join(spans.withColumnRenamed("row_key", "_row_key").withColumnRenamed("spans", "_spans"), "_row_key", "left")
    column, names = docs.columns.index(text), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(column), batch.column(len(names))
            data, at = utf8(strings(texts))
            new, rows = [], []
            for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own = data[start:end]
                if not spans[i].is_valid:
                    new.append(texts[i].as_py())
                    rows.append((end - start, 0, 0, hashlib.sha256(own).hexdigest()))
                    continue
                runs = _merged(spans[i].values, end - start)
                edges = [0, *runs.ravel().tolist(), end - start]
                kept = b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                new.append(kept.decode(errors="ignore"))
                rows.append((end - start, end - start - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            arrays = [batch.column(i) for i in range(len(names))]
            arrays[column] = pa.array(new, texts.type)
            numbers = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*arrays, *numbers], [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = docs.select(*names).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return joined.select(*names, "_spans").mapInArrow(cut, schema)
