"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split as GPT-2's pattern does. A minimal perfect hash over the vocabulary
resolves pre-tokens that are one token; the rest are merged with a heap over a linked list
of their bytes. Texts are encoded whole; null is empty text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from orderflow.llm.character_classes import SPACE, classes, split_contractions
from orderflow.llm.flat import blocks, code_points, prefix_hash, runs, span_hash, strings
from orderflow.llm.word_memo import WordMemo


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _displace(h: int, seed: int, n: int) -> int:
    return (((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF) >> 20) % n


class PerfectHash:
    """Minimal perfect hash of byte strings by hash and displace: every key has its own
    slot in a table as long as the key list, and unknown strings are told apart by comparing."""

    def __init__(self, keys: list[bytes], per_bucket: int = 4):
        n = len(keys)
        self.buckets = max(1, n // per_bucket)
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        self.seeds = [0] * self.buckets
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        for i, h in enumerate(hashes):
            groups[h % self.buckets].append(i)
        free = None
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            members = groups[b]
            if len(members) == 1:
                free = free or [i for i in range(n) if self.keys[i] is None]
                slots = [free.pop()]
                self.seeds[b] = -slots[0] - 1
            else:
                seed = 0
                while True:
                    seed += 1
                    slots = []
                    for i in members:
                        slot = _displace(hashes[i], seed, n)
                        if self.keys[slot] is not None or slot in slots:
                            break
                        slots.append(slot)
                    else:
                        break
                self.seeds[b] = seed
            for slot, i in zip(slots, members):
                self.keys[slot], self.values[slot] = keys[i], i

    def get(self, key: bytes) -> int:
        """The position of the key in the list, or -1."""
        if not self.keys:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.buckets]
        slot = -seed - 1 if seed < 0 else _displace(h, seed, len(self.keys))
        return self.values[slot] if self.keys[slot] == key else -1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: the pair of neighbours of lowest rank, leftmost first, is joined
    until no pair is a token."""
    n = len(piece)
    ends = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if middle <= i or middle >= n or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, -1
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i : ends[end]])) is not None:
                heapq.heappush(heap, (rank, i, ends[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


def pre_tokens(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts start, with the end of the last.

    They are contractions ('s, 't, 're, 've, 'm, 'll, 'd) and runs of letters, of numbers or
    of other characters, each with one blank before it; white space left over stands alone,
    and its last character stands apart if text follows."""
    kind = classes()[points]
    starts, ends = runs(kind, bounds)
    if not len(starts):
        return np.zeros(1, np.int64)
    cut = np.zeros(len(points) + 1, bool)
    cut[starts] = cut[-1] = True
    first = np.zeros(len(points) + 1, bool)
    first[bounds] = True
    spaces = kind[starts] == SPACE
    followed = spaces & ~first[ends]
    last = ends[followed] - 1
    cut[last] = True
    blank = last[points[last] == 32]
    cut[blank + 1] = False
    split_contractions(points, kind, cut, first)
    return np.flatnonzero(cut)


class ByteBpe:
    """Encoder and decoder for one vocabulary of fewer than 65,536 tokens."""

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash | None = None):
        self.ranks = ranks
        self.whole, self.whole_ids = whole or PerfectHash(list(ranks)), list(ranks.values())
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.decimal = {rank: str(rank) for rank in ranks.values()}
        self.memo = WordMemo(self._encode_pieces)

    def encode_piece(self, piece: bytes) -> list[int]:
        at = self.whole.get(piece)
        return [self.whole_ids[at]] if at >= 0 else merge(piece, self.ranks)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode_piece(p.encode()) for p in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        points, bounds = code_points(texts)
        cuts = pre_tokens(points, bounds)
        if len(cuts) < 2:
            return [np.zeros(0, np.uint16) for _ in texts]
        joined = "".join(texts)
        hashes = span_hash(prefix_hash(points), cuts[:-1], cuts[1:])
        ids, lengths = self.memo.ids(hashes, lambda i: joined[cuts[i] : cuts[i + 1]])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.split(ids, ends[np.searchsorted(cuts, bounds[1:-1])])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_coders: dict[str, ByteBpe] = {}


def coder(path: str, tables) -> ByteBpe:
    """One coder per Python process and vocabulary."""
    if path not in _coders:
        _coders[path] = ByteBpe(*tables.value)
    return _coders[path]


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each text's token ids (16-bit, little-endian) and the bytes that they decode to.

    One row per input row: `key`, n_tokens, token_ids, decoded. `vocabulary` is a rank file
    that the driver reads; its size is fixed, whatever the corpus."""
    return _map_tokens(docs, vocabulary, text, key, "n_tokens long, token_ids binary, decoded binary", _contents)


def digest_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The same encoding and decoding, with SHA-256 digests in place of the ids (decimal,
    joined by one blank) and of the decoded bytes."""
    return _map_tokens(docs, vocabulary, text, key, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _contents(bpe: ByteBpe, ids: np.ndarray) -> tuple:
    return len(ids), ids.astype("<u2").tobytes(), bpe.decode(ids.tolist())


def _digests(bpe: ByteBpe, ids: np.ndarray) -> tuple:
    listed = ids.tolist()
    return len(ids), sha256(" ".join(map(bpe.decimal.__getitem__, listed)).encode()).hexdigest(), sha256(bpe.decode(listed)).hexdigest()


def _map_tokens(docs, vocabulary, text, key, columns, make) -> DataFrame:
    ranks = read_ranks(vocabulary)
    tables = docs.sparkSession.sparkContext.broadcast((ranks, PerfectHash(list(ranks))))
    kind = docs.schema[key].dataType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]
    types = [pa.int64() if c.endswith("long") else pa.binary() if c.endswith("binary") else pa.string() for c in columns.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary, tables)
        for batch in batches:
            column = strings(batch.column(1))
            for start, stop in blocks(column):
                rows = [make(bpe, ids) for ids in bpe.encode(column[start:stop].to_pylist())]
                values = [pa.array(v, t) for v, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *values], [key, *names])

    return docs.select(docs[key], docs[text]).mapInArrow(encode, f"`{key}` {kind}, {columns}")
