"""Exact BM25 search for the best documents, with block-max pruning.

Each partition of the documents is a shard with its own inverted index; scores use the
statistics of the whole corpus, so the shards' best documents merge into the exact answer.
In a shard, a query first reads the short posting lists. Long lists are kept with their
largest score per block of documents: a document is scored in full only if its short lists
and its block's maxima could bring it among the best (block-max WAND). Many queries are searched
together, so that the long lists of a block are added up as one product of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.flat import blocks, spread, strings, utf8, words
from orderflow.llm.storage import stored

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
#: Relative error that scores in single precision may have.
SLACK = 1e-4
#: A list is long if it holds more than this part of a shard's documents.
LONG = 1 / 32
#: Query terms that are searched in one pass; they are broadcast, at 16 bytes each.
PASS_TERMS = 4_000_000
#: Queries whose shard results are merged in one group.
MERGED = 128
#: Scores of queries and documents that are worked out together, at about 20 bytes each.
CELLS = 4_000_000


def _terms(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of blocks of texts, in lower case, and where each text's begin."""
    texts = strings(batch.column(column))
    for start, stop in blocks(texts):
        hashes, at, _ = words(*utf8(pc.utf8_lower(texts[start:stop])))
        yield start, stop, hashes, at


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, df, total): in how many texts each word hash stands and how often in all;
    counted per partition first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, size = [], [], 0

        def summed() -> pa.RecordBatch:
            term, number, df = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
            total = np.bincount(number, np.concatenate(counts), len(term)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(df), pa.array(total)], ["term", "df", "total"])

        for batch in batches:
            for _, _, hashes, at in _terms(batch, 0):
                for a, b in zip(at[:-1], at[1:]):
                    term, times = np.unique(hashes[a:b], return_counts=True)
                    held.append(term)
                    counts.append(times)
                    size += len(term)
                if size > 1 << 23:
                    yield summed()
                    held, counts, size = [], [], 0
        if held:
            yield summed()

    return docs.select("text").mapInArrow(count, "term long, df long, total long").groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total").alias("total"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, hashes, at in _terms(batch, 1):
                own = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                ids = np.repeat(np.asarray(batch.column(0)[start:stop]), [len(o) for o in own])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(own).view(np.int64))], ["query_id", "term"])

    return queries.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "query_id long, term long").distinct()


@dataclass
class QueryBlock:
    """Queries as ranges of term numbers; terms are sorted hashes with their weights."""

    ids: np.ndarray
    at: np.ndarray
    term: np.ndarray
    hashes: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QueryBlock:
        ids, hashes = rows["query_id"].to_numpy(), rows["term"].to_numpy().view(np.uint64)
        known, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.lexsort((number, ids))
        names, start = np.unique(ids[order], return_index=True)
        return cls(names, np.append(start, len(ids)), number[order], known, rows["idf"].to_numpy()[first])


class Shard:
    """An inverted index over some documents for the terms of a block of queries."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_terms: int):
        place = self._alike(doc, term, len(ids), n_terms)
        ids, doc = ids[np.argsort(place)], place[doc]
        order = np.lexsort((doc, term))
        self.ids, self.doc, self.score = ids, doc[order], score[order]
        self.at = np.searchsorted(term[order], np.arange(n_terms + 1))
        # The same postings by document, for exact scores.
        order = np.lexsort((term, doc))
        self.own_term, self.own_score = term[order], score[order]
        self.asked = np.zeros(n_terms, bool)
        self.size = np.diff(self.at)
        self.long = np.full(n_terms, -1)
        often = np.flatnonzero(self.size > max(8, LONG * len(ids)))
        self.long[often] = np.arange(len(often))
        self.blocks = -(-len(ids) // BLOCK_DOCS)
        self.held = np.searchsorted(doc[order], np.arange(self.blocks * BLOCK_DOCS + 1))
        self.scores = np.zeros((self.blocks, len(often), BLOCK_DOCS), np.float32)
        for row, t in enumerate(often.tolist()):
            part = slice(self.at[t], self.at[t + 1])
            self.scores[self.doc[part] // BLOCK_DOCS, row, self.doc[part] % BLOCK_DOCS] = self.score[part]
        self.most = self.scores.max(2).T

    @staticmethod
    def _alike(doc: np.ndarray, term: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """A place for each document: those with the same commonest term, and of like length,
        stand together, which keeps the blocks' maxima close to the scores."""
        common = np.bincount(term, minlength=n_terms)
        first = np.zeros(n_docs, np.int64)
        np.maximum.at(first, doc, common[term].astype(np.int64) * n_terms + term)
        place = np.empty(n_docs, np.int64)
        place[np.lexsort((np.bincount(doc, minlength=n_docs), first))] = np.arange(n_docs)
        return place

    def best(self, queries: list[np.ndarray], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, given as its terms: ids and scores of the k best documents that hold one of them."""
        step = max(1, CELLS // (self.blocks * BLOCK_DOCS))
        return [found for first in range(0, len(queries), step) for found in self._best(queries[first : first + step], k)]

    def _best(self, queries: list[np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        terms, query = np.concatenate(queries), np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        long, shape = self.long[terms], (len(queries), self.blocks, BLOCK_DOCS)
        asked = np.zeros((len(queries), len(self.most)), np.float32)
        asked[query[long >= 0], long[long >= 0]] = 1
        short, of = terms[long < 0], query[long < 0]
        places = spread(self.at[short], self.size[short])
        cell = np.repeat(of * (self.blocks * BLOCK_DOCS), self.size[short]) + self.doc[places]
        partial = np.bincount(cell, self.score[places], np.prod(shape)).astype(np.float32).reshape(shape)
        limit = partial.max(2) + asked @ self.most

        def near(query: np.ndarray, block: np.ndarray) -> np.ndarray:
            """The scores of whole blocks in single precision.  All queries that need a block are
            multiplied with it at once."""
            total, order = partial[query, block], np.argsort(block, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                total[part] += asked[query[part]] @ self.scores[block[part[0]]]
            return total

        first = np.argsort(-limit, 1)[:, : 2 + k // BLOCK_DOCS]
        found = near(np.repeat(np.arange(len(queries)), first.shape[1]), first.ravel()).reshape(len(queries), -1)
        least = np.partition(found, -k, 1)[:, -k] * (1 - SLACK) if found.shape[1] >= k else np.zeros(len(queries), np.float32)
        query, block = np.nonzero((limit * (1 + SLACK) >= least[:, None]) & (limit > 0))
        score = near(query, block) if len(query) else np.zeros((0, BLOCK_DOCS), np.float32)
        row, place = np.nonzero((score >= least[query, None]) & (score > 0))
        docs, score, query = block[row] * BLOCK_DOCS + place, score[row, place], query[row]
        at = np.searchsorted(query, np.arange(len(queries) + 1))
        for terms, a, b in zip(queries, at[:-1], at[1:]):
            near_best = docs[a:b]
            if b - a > k:
                near_best = near_best[score[a:b] >= np.partition(score[a:b], -k)[-k] * (1 - SLACK)]
            exact = np.round(self._exact(near_best, terms), 9)
            top = np.lexsort((self.ids[near_best], -exact))[:k]
            yield self.ids[near_best[top]], exact[top]

    def _exact(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Scores in double precision, added up in the order of the terms."""
        sizes = self.held[docs + 1] - self.held[docs]
        places = spread(self.held[docs], sizes)
        self.asked[terms] = True
        score = np.where(self.asked[self.own_term[places]], self.own_score[places], 0)
        self.asked[terms] = False
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), score, len(docs))


def _search(docs: DataFrame, block: QueryBlock, mean_words: float, k: int) -> DataFrame:
    """(part, query_ids, doc_ids, scores) per shard and MERGED queries, as packed arrays."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, seen = shared.value, 0
        ids, doc, term, score = [], [], [], []
        n_terms = len(queries.hashes)
        for batch in batches:
            for start, stop, hashes, at in _terms(batch, 1):
                number = np.searchsorted(queries.hashes, hashes).clip(max=n_terms - 1)
                known = queries.hashes[number] == hashes
                size = np.diff(at)
                text = np.repeat(np.arange(len(size)), size)[known]
                pair, tf = np.unique(text * n_terms + number[known], return_counts=True)
                text, number = pair // n_terms, pair % n_terms
                weight = tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[text] / mean_words))
                ids.append(np.asarray(batch.column(0)[start:stop]))
                doc.append((text + seen).astype(np.int32))
                term.append(number.astype(np.int32))
                score.append(weight * queries.idf[number])
                seen += stop - start
        if not seen:
            return
        shard = Shard(*map(np.concatenate, (ids, doc, term, score)), n_terms)
        del doc, term, score
        for first in range(0, len(queries.ids), MERGED):
            part = range(first, min(first + MERGED, len(queries.ids)))
            found = shard.best([queries.term[queries.at[q] : queries.at[q + 1]] for q in part], k)
            names = np.repeat(queries.ids[first : first + MERGED], [len(f[0]) for f in found])
            packed = [names, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([first // MERGED]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                ["part", "query_ids", "doc_ids", "scores"])

    return docs.mapInArrow(search, "part long, query_ids binary, doc_ids binary, scores binary")


def _merge(found: DataFrame, k: int) -> DataFrame:
    def merge(rows: pa.Table) -> pa.Table:
        read = lambda c, t: np.concatenate([np.frombuffer(b.as_buffer(), t) for x in rows[c].chunks for b in x])
        query, doc, score = read("query_ids", np.int64), read("doc_ids", np.int64), read("scores", np.float64)
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        top = rank <= k
        return pa.table({"query_id": query[top], "rank": rank[top], "doc_id": doc[top], "score": score[top]})

    return found.groupBy("part").applyInArrow(merge, "query_id long, rank long, doc_id long, score double")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best rows of docs for each query text: query_id, rank (from 1), doc_id, score.

    Both have an integer doc_id and text. Every distinct word of a query counts once. Equal
    scores rank by doc_id. Texts without words, null ones included, find nothing and are not
    found; rows with a null doc_id are left out. A query row that is repeated counts once."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counts = stored(document_frequencies(docs), "frequencies")
    n_docs = docs.count()
    n_words = counts.agg(F.sum("total")).first()[0] or 0
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    wanted = _query_terms(queries.where("doc_id is not null"))
    weighted = stored(wanted.join(counts, "term").select("query_id", "term", idf.alias("idf")), "queries")
    passes = max(1, -(-weighted.count() // PASS_TERMS))
    results = []
    for i in range(passes):
        block = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i).toArrow()
        if block.num_rows:
            results.append(stored(_merge(_search(docs, QueryBlock.of(block), max(n_words / max(n_docs, 1), 1), k), k), "found"))
    if not results:
        return docs.sparkSession.createDataFrame([], "query_id long, rank long, doc_id long, score double")
    return reduce(DataFrame.unionByName, results)
