"""Mixture-controlled packing of documents into training sequences.

Every window of sequences is filled from one queue per source by deficit round-robin: a
source is credited its share of the window's tokens, hands over documents while it has
credit, and carries what is left (or overdrawn) into the next window. Documents are dealt
to bins that are packed side by side; a bin starts with the deficits that the bins before
it leave, so the mixture also holds across partitions.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.flat import spread
from orderflow.llm.storage import stored
from orderflow.llm.word_tokens import token_table

PIECES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def serve(lengths: np.ndarray, source: np.ndarray, share: np.ndarray, deficit: np.ndarray,
          window: int) -> list[tuple[int, int, int]]:
    """The order in which documents fill the windows, as (document, first token, tokens).

    `source` has each document's queue, `share` each queue's part of the tokens and
    `deficit` what it is owed at first. A document is cut only where a window is full."""
    queues = [deque(np.flatnonzero((source == s) & (lengths > 0)).tolist()) for s in range(len(share))]
    deficit, begun, out = deficit.astype(float).copy(), {}, []
    left = int(lengths.sum())
    while left:
        room = min(window, left)
        left -= room
        while room:
            open_queues = [s for s, q in enumerate(queues) if q]
            owed = share[open_queues]
            owed = owed if owed.any() else np.ones(len(owed))
            deficit[open_queues] += room * owed / owed.sum()
            ready = [s for s in open_queues if deficit[s] > 0] or [max(open_queues, key=deficit.__getitem__)]
            for s in ready:
                served = False
                while queues[s] and room and (deficit[s] > 0 or not served):
                    doc = queues[s][0]
                    start = begun.pop(doc, 0)
                    take = min(int(lengths[doc]) - start, room)
                    out.append((doc, start, take))
                    if start + take == lengths[doc]:
                        queues[s].popleft()
                    else:
                        begun[doc] = start + take
                    deficit[s] -= take
                    room -= take
                    served = True
    return out


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Where sequences start, with the end: full ones, then powers of two for the rest."""
    full, rest = divmod(total, length)
    sizes = [length] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))]).astype(np.int64)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, window: int = 64,
                   bin_tokens: int = 4_000_000, text: str = "text", source: str = "source",
                   mixture: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens, without padding.

    One row per piece: doc_id, start (its document's tokens before it), length, ids_crc32,
    doc_tokens, sequence_id, offset (in the sequence), token_ids. Null or empty texts give
    their `end_id`; a null source is a source of its own; repeated rows are packed each.
    `window` counts the sequences over which the mixture is held.

    `mixture` has the target share of each source (null: ""), by default its share of all tokens.
    Once a source of a bin runs out, the others share its part by their targets; sources without a
    target come last. All tokens are packed in any case."""
    named = docs.select(docs["doc_id"], F.coalesce(docs[source].cast("string"), F.lit("")).alias("source"),
                        docs[text].alias("text"))
    tokens = stored(token_table(named, vocabulary, end_id, "text", ["doc_id", "source"]), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    bins = max(1, -(-total // bin_tokens))
    tokens = tokens.withColumn("bin", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(bins)))

    held = tokens.groupBy("bin", "source").agg(F.sum("n_tokens").alias("held"))
    shares = held.groupBy("source").agg((F.sum("held") / F.lit(max(total, 1))).alias("share"))
    sizes = held.groupBy("bin").agg(F.sum("held").alias("size"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    grid = held.join(sizes, "bin").join(shares, "source")
    target = F.col("share")
    if mixture is not None:
        target = F.lit(0.0)
        for name, part in mixture.items():
            target = F.when(F.col("source") == name, float(part)).otherwise(target)
    quotas = grid.withColumn("owed", F.coalesce(
        F.sum(F.col("share") * F.col("size") - F.col("held")).over(before), F.lit(0.0)))
    quotas = stored(quotas.select("bin", "source", target.alias("share"), "owed"), "quotas")

    def pack(key: tuple, rows: pa.Table, quota: pa.Table) -> pa.Table:
        names = {s: i for i, s in enumerate(quota["source"].to_pylist())}
        rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        sizes = rows["n_tokens"].to_numpy()
        queue = np.array([names[s] for s in rows["source"].to_pylist()])
        served = serve(sizes, queue, quota["share"].to_numpy(), quota["owed"].to_numpy(), window * length)
        doc, start, taken = np.array(served, np.int64).T
        at = np.cumsum(taken) - taken
        cuts = sequence_starts(int(sizes.sum()), length)
        first, last = np.searchsorted(cuts, at, "right") - 1, np.searchsorted(cuts, at + taken, "left") - 1
        piece = np.repeat(np.arange(len(doc)), last - first + 1)
        sequence = spread(first, last - first + 1)
        begin = np.maximum(at[piece], cuts[sequence])
        size = np.minimum((at + taken)[piece], cuts[sequence + 1]) - begin
        start, doc = start[piece] + begin - at[piece], doc[piece]
        ids = [x.as_buffer() for chunk in rows["token_ids"].chunks for x in chunk]
        parts = [ids[d].slice(2 * s, 2 * n).to_pybytes() for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
        checks = [zlib.crc32(np.frombuffer(p, "<u2").astype("<u4")) for p in parts]
        return pa.table({
            "doc_id": rows["doc_id"].take(pa.array(doc)), "start": start, "length": size,
            "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": sizes[doc],
            "sequence_id": (key[0].as_py() << 32) + sequence, "offset": begin - cuts[sequence], "token_ids": parts})

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = tokens.withColumn("order", F.xxhash64("doc_id", F.lit("order")))
    return ordered.groupBy("bin").cogroup(quotas.groupBy("bin")).applyInArrow(
        pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long, token_ids binary")
