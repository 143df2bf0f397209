"""Token sequences in a keyed training order, as binary shards of fixed stride.

Documents become sequences of `length` tokens. A keyed Feistel permutation with
cycle-walking gives each of the n sequences its own slot from 0 to n - 1. Shard k holds the
slots from k * RECORDS on, in one file of records in slot order. So slot i is in shard
i // RECORDS at byte i % RECORDS * stride, and a training run can stop anywhere and go on
from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.feistel import permute
from orderflow.llm.storage import stored
from orderflow.llm.word_tokens import token_table

#: Sequences of a shard. All shards but the last are full, and none outgrows a task.
RECORDS = 1024
#: Bytes after each record's tokens: the row separator of Spark's text writer.
TRAILER = 2


def _sequences(docs: DataFrame, vocabulary: str, length: int, end_id: int, text: str) -> DataFrame:
    """(part, place, tokens) of every sequence: its input partition and its place there."""
    tokens = token_table(docs, vocabulary, end_id, text, [])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rest, made, part = np.zeros(0, "<u2"), 0, TaskContext.get().partitionId()

        def batch_of(ids: np.ndarray, at: int) -> pa.RecordBatch:
            n = len(ids) // length
            offsets = pa.py_buffer((np.arange(n + 1) * 2 * length).astype(np.int32))
            rows = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(np.ascontiguousarray(ids))])
            return pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int64()), pa.array(np.arange(at, at + n)), rows], ["part", "place", "tokens"])

        for batch in batches:
            ids = np.concatenate([rest, *(np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(0))])
            full = len(ids) // length * length
            if full:
                yield batch_of(ids[:full], made)
                made += full // length
            rest = ids[full:]
        if len(rest):
            yield batch_of(np.concatenate([rest, np.full(length - len(rest), end_id, "<u2")]), made)

    return tokens.select("token_ids").mapInArrow(cut, "part long, place long, tokens binary")


def training_sequences(docs: DataFrame, vocabulary: str, key: str, length: int = 2048,
                       end_id: int = 1, text: str = "text") -> DataFrame:
    """One row per sequence: slot and tokens (16-bit, little-endian).

    The texts of an input partition, each closed by `end_id`, are cut every `length`
    tokens; the last sequence of a partition is filled up with `end_id`. Null and empty
    texts give their `end_id` alone. Two runs over the same partitions give the same slots.
    A table without rows has no sequences."""
    made = stored(_sequences(docs, vocabulary, length, end_id, text), "sequences")
    parts = made.groupBy("part").agg(F.count("*").alias("n"))
    size = parts.agg(F.sum("n")).first()[0] or 0
    # One row per input partition.
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), size, key))

    return made.join(F.broadcast(starts), "part").select(slot(F.col("start") + F.col("place")).alias("slot"), "tokens")


def write_shards(sequences: DataFrame, path: str, records: int = RECORDS) -> None:
    """Write slots 0 to n - 1 as one file for every `records` of them, each by a task of its own."""
    last = sequences.agg(F.max("slot")).first()[0] or 0
    shard = F.floor(F.col("slot") / records).cast("int")
    dealt = sequences.withColumn("shard", shard).repartitionById(last // records + 1, "shard").sortWithinPartitions("shard", "slot")
    dealt.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy(
        "shard").option("lineSep", "\0" * TRAILER).text(path)


def read_shards(spark: SparkSession, path: str, length: int = 2048, start: int = 0, records: int = RECORDS) -> DataFrame:
    """One row per record from slot `start` on: shard, position (in the shard, from 0),
    tokens_crc32 and tokens. Shards before that slot are not read."""
    stride = 2 * length + TRAILER
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:
        files = files.withColumn("shard", F.lit(0))  # No sequence was written.

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)[:, :-TRAILER]
                first = max(0, start - shard * records)
                part = [row.tobytes() for row in rows[first:]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(part), pa.int32()), pa.array(np.arange(first, first + len(part))),
                    pa.array([zlib.crc32(row) for row in part], pa.int64()), pa.array(part, pa.binary())],
                    ["shard", "position", "tokens_crc32", "tokens"])

    return files.where(F.col("shard") >= start // records).select(F.col("shard").cast("int"), "content").mapInArrow(
        cut, "shard int, position long, tokens_crc32 long, tokens binary")
