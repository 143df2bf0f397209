"""Many queries are searched in a shard at once, with the results of scoring every document."""

import numpy as np
import pytest

from orderflow.llm import bm25_search
from orderflow.llm.bm25_search import Shard


@pytest.mark.parametrize("cells", [1, bm25_search.CELLS])
def test_queries_searched_together_equal_brute_force(monkeypatch, cells):
    monkeypatch.setattr(bm25_search, "CELLS", cells)
    rng = np.random.default_rng(5)
    n_docs, n_terms, k = 700, 90, 10
    # Few first terms are in most documents, so that both long and short lists are read.
    held = rng.random((n_docs, n_terms)) < np.linspace(0.9, 0.005, n_terms) ** 2
    held[300:340] = held[300]
    doc, term = np.nonzero(held)
    score = (1 + term % 7) / 4 + np.where((doc >= 300) & (doc < 340), 0, doc % 5) / 8
    ids = rng.permutation(n_docs) * 3
    queries = [np.flatnonzero(row) for row in held[::9]] + [np.array([n_terms - 1])]
    shard = Shard(ids, doc.astype(np.int32), term.astype(np.int32), score, n_terms)
    whole = np.zeros((n_docs, n_terms))
    whole[doc, term] = score
    for terms, (found, scores) in zip(queries, shard.best(queries, k), strict=True):
        total = np.round(whole[:, terms].sum(1), 9)
        best = [i for i in np.lexsort((ids, -total))[:k] if total[i] > 0]
        assert found.tolist() == ids[best].tolist()
        assert scores.tolist() == total[best].tolist()
