"""Token ids of whole texts for a vocabulary that encodes each word by itself."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.character_classes import NUMBER, SPACE, classes, split_contractions
from orderflow.llm.flat import blocks, code_points, prefix_hash, runs, span_hash, strings
from orderflow.llm.word_memo import WordMemo


def normalized(text: str) -> str:
    """Composed characters in lower case, character by character."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


def word_spans(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters or of other characters, single digits and contractions, without white space."""
    kind = classes()[points]
    cut = np.zeros(len(points) + 1, bool)
    first = np.zeros(len(points) + 1, bool)
    first[bounds] = True
    cut[runs(kind, bounds)[0]] = cut[-1] = True
    cut[:-1] |= kind == NUMBER
    split_contractions(points, kind, cut, first)
    cuts = np.flatnonzero(cut)
    words = kind[cuts[:-1]] != SPACE
    return cuts[:-1][words], cuts[1:][words]


class WordTokenizer:
    """Encodes texts with the rules of a tokenizers file; distinct words are encoded once."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.memo = WordMemo(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text's ids start, with the end of the last."""
        texts = [normalized(t) for t in texts]
        points, bounds = code_points(texts)
        if not len(points):
            return np.zeros(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
        starts, ends = word_spans(points, bounds)
        joined = "".join(texts)
        hashes = span_hash(prefix_hash(points), starts, ends)
        ids, lengths = self.memo.ids(hashes, lambda i: joined[starts[i] : ends[i]])
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, bounds)]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str, content) -> WordTokenizer:
    """One tokenizer per Python process and file; content is a broadcast of the file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(content.value)
    return _tokenizers[path]


def token_table(docs: DataFrame, vocabulary: str, end_id: int, text: str, keep: list[str]) -> DataFrame:
    """The columns of `keep`, then token_ids (16-bit, little-endian, closed by end_id) and n_tokens."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(vocabulary, content)
        for batch in batches:
            column = strings(batch.column(len(keep)))
            for start, stop in blocks(column):
                ids, at = words.encode(column[start:stop].to_pylist())
                ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
                offsets = pa.py_buffer((at * 2).astype(np.int32))
                binary = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, offsets, pa.py_buffer(ids.astype("<u2"))])
                kept = [batch.column(i)[start:stop] for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, binary, pa.array(np.diff(at))], [*keep, "token_ids", "n_tokens"])

    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*(docs[c] for c in keep), docs[text]).mapInArrow(encode, f"{types}token_ids binary, n_tokens long")
