"""A quality classifier on random-indexing word vectors.

Texts are read as units: words in lower case, runs of symbols, and marks for the form of a
word (capitals, repeated, digits). Each unit has a sparse random index vector; its word
vector sums the index vectors of its neighbours in the training texts. A document is the
mean of its units' vectors, judged by a two-layer network whose probabilities are
calibrated by a temperature on held-back examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.flat import BLOCK, blocks, mix, prefix_hash, runs, span_hash, strings, utf8

BUCKETS = 1 << 16
DIMENSIONS, NONZERO, REACH, HIDDEN = 64, 4, 2, 16
#: Units whose neighbours are added up at once, which bounds the driver's memory.
GROUP = 1 << 18
FORMS = ("symbol", "capitals", "capitalized", "number", "repeated", "plain")

_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t\n\v\f\r")] = 0
_CLASS[33:127] = 3
_CLASS[list(b"0123456789")] = 2
_CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = 1


def units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers below BUCKETS for each run of letters, digits or symbols, its form and its
    content, and how many numbers stand before each text."""
    starts, ends = runs(_CLASS[data], bounds)
    if not len(starts):
        return np.zeros(0, np.uint16), np.zeros(len(bounds), np.int64)
    kind = _CLASS[data[starts]]
    starts, ends, kind = starts[kind > 0], ends[kind > 0], kind[kind > 0]
    upper = (data >= 65) & (data <= 90)
    capitals = np.concatenate([[0], np.cumsum(upper)])
    count = capitals[ends] - capitals[starts]
    words = span_hash(prefix_hash(data + 32 * upper.astype(np.uint8)), starts, ends)
    repeated = np.zeros(len(words), bool)
    repeated[1:] = words[1:] == words[:-1]
    form = np.select([kind == 3, kind == 2, repeated, (count > 1) & (2 * count >= ends - starts), count > 0],
                     [0, 3, 4, 1, 2], 5).astype(np.uint64)
    content = words % np.uint64(BUCKETS - len(FORMS)) + np.uint64(len(FORMS))
    return np.stack([form, content], 1).ravel().astype(np.uint16), 2 * np.searchsorted(starts, bounds)


def index_entries() -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vector of each unit: NONZERO dimensions and their signs."""
    h = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Unit vectors in the direction of the neighbours' summed index vectors; units that the
    texts lack have their own index vector alone."""
    at, sign = index_entries()
    context = np.zeros(BUCKETS * DIMENSIONS)

    def add(to: np.ndarray, of: np.ndarray) -> None:
        for k in range(NONZERO):
            np.add.at(context, to * DIMENSIONS + at[of, k], sign[of, k])

    add(np.arange(BUCKETS), np.arange(BUCKETS))
    size = np.cumsum([len(t) for t in texts])
    for group in np.split(np.arange(len(texts)), np.searchsorted(size, np.arange(GROUP, size[-1], GROUP))):
        ids = np.concatenate([np.zeros(0, np.uint16), *(texts[i] for i in group)]).astype(np.int32)
        text = np.repeat(group, [len(texts[i]) for i in group])
        for step in range(1, 2 * REACH + 1):
            together = text[step:] == text[:-step]
            after, before = ids[step:][together], ids[:-step][together]
            add(after, before)
            add(before, after)
    context = context.reshape(BUCKETS, DIMENSIONS)
    return (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def pooled(vectors: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The mean vector of each text; zeros for a text without units."""
    out = np.zeros((len(at) - 1, vectors.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        for i, a, b in zip(full.tolist(), at[full].tolist(), at[full + 1].tolist()):
            for k in range(a, b, 1 << 18):
                out[i] += vectors[ids[k : min(b, k + (1 << 18))]].sum(0)
            out[i] /= b - a
    return out


@dataclass
class QualityModel:
    """Word vectors already multiplied by the first layer, which the mean allows, and the rest."""

    first: np.ndarray
    bias: np.ndarray
    second: np.ndarray
    offset: float
    temperature: float

    def score(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1 for each text."""
        hidden = np.maximum(pooled(self.first, ids, at) + self.bias, 0)
        return 1 / (1 + np.exp(-(hidden @ self.second + self.offset) / self.temperature))


def train(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 600, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit on four fifths of the examples with Adam; set the temperature on the rest."""
    rng = np.random.default_rng(seed)
    vectors = word_vectors(texts)
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    x = pooled(vectors, np.concatenate(texts), at)
    scale = 1 / (x.std(0) + 1e-3)
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    y = labels.astype(np.float32)
    p = [rng.normal(0, (2 / DIMENSIONS) ** 0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    m, v = [np.zeros_like(w) for w in p], [np.zeros_like(w) for w in p]
    xs = (x - x.mean(0)) * scale
    for t in range(1, rounds + 1):
        h = np.maximum(xs[fit] @ p[0] + p[1], 0)
        error = (1 / (1 + np.exp(-(h @ p[2] + p[3]))) - y[fit]) / len(fit)
        back = np.outer(error, p[2]) * (h > 0)
        for i, g in enumerate((xs[fit].T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
            g = g + 1e-4 * p[i]
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            p[i] = p[i] - rate * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    logits = np.maximum(xs[held] @ p[0] + p[1], 0) @ p[2] + p[3]
    loss = lambda t: np.mean(np.logaddexp(0, -np.where(y[held] == 1, 1, -1) * logits / t)) if len(held) else t
    temperature = float(min(np.geomspace(0.25, 8, 41), key=loss)) if len(held) else 1.0
    weights = (scale[:, None] * p[0]).astype(np.float32)
    return QualityModel(vectors @ weights, p[1] - x.mean(0) @ weights, p[2], float(p[3][0]), temperature)


def _units_table(docs: DataFrame, keep: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = strings(batch.column(1))
            for start, stop in blocks(column):
                ids, at = units(*utf8(column[start:stop]))
                rows = [ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], pa.array(rows, pa.binary())], [keep, "units"])

    return docs.select(keep, "text").mapInArrow(read, f"{keep} int, units binary")


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = 4000) -> QualityModel:
    """Learn from at most `examples` labelled documents, chosen by a hash of their id.

    labels has doc_id and quality (0 or 1; null rows are left out). The bound holds for the
    driver's memory; word vectors and weights have a fixed size. With one label alone, the
    model gives that label's share everywhere."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct().orderBy(
        F.xxhash64("doc_id"), "quality").limit(examples)
    rows = _units_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("quality").cast("int").alias("quality"), "text"), "quality").toArrow()
    texts = [np.frombuffer(u, np.uint16) for u in rows["units"].to_pylist()]
    y = rows["quality"].to_numpy()
    if len(set(y.tolist())) < 2:
        offset = 10.0 * (2 * float(y[0]) - 1) if len(y) else 0.0
        return QualityModel(np.zeros((BUCKETS, 1), np.float32), np.zeros(1), np.zeros(1), offset, 1.0)
    return train(texts, y)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of docs and `score`, the probability that the text is of good quality.
    Null is empty text, which gets the score of a text without words. A column of docs named
    `score` gives way to the new one."""
    docs = docs.drop("score")
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(column))
            for start, stop in blocks(texts, 2 * BLOCK):
                scores = shared.value.score(*units(*utf8(texts[start:stop])))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.select(*docs.columns).schema.add("score", "double"))
