"""Target mixtures, columns with clashing names, shared licence passages and further personal data.
All personal data and keys here are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from orderflow.llm import packing
from orderflow.llm.license_scan import SuffixAutomaton
from orderflow.llm.quality_classifier import QualityModel, BUCKETS
from orderflow.llm.surrogates import iban_remainder, is_long_address, replace_entities


def test_automaton_knows_every_place_of_a_run():
    rng = np.random.default_rng(1)
    texts = {str(i): rng.integers(0, 3, 40).tolist() for i in range(5)}
    automaton = SuffixAutomaton()
    for symbols in texts.values():
        automaton.add(symbols)
    for name, symbols in texts.items():
        automaton.mark(name, symbols)
    for symbols in texts.values():
        for first in range(0, 36, 3):
            run, state = symbols[first : first + 4], 0
            for symbol in run:
                state = automaton.next[state][symbol]
            assert automaton.ends[state] == {(n, e) for n, s in texts.items() for e in range(4, 41) if s[e - 4 : e] == run}


@pytest.mark.parametrize("value", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8:85a3::8a2e:370:7334",
                                   "2001:0db8:0000:0000:0000:ff00:0042:8329", "AKIA" + "QX7Z" * 4, "ghp_" + "a1B2" * 9])
def test_accounts_addresses_and_keys_are_replaced(value):
    text, found = replace_entities(f"It is {value}, he said.", "k")
    assert len(found) == 1 and value not in text and text.startswith("It is ") and text.endswith(", he said.")
    new = text[6:-10]
    if value[2:4].isdecimal() and value[0].isalpha():
        assert iban_remainder(new.replace(" ", "")) == 1 and new[:2] == value[:2] and len(new) == len(value)
    elif ":" in value:
        assert is_long_address(new)
    else:
        assert new[:4] == value[:4] and len(new) == len(value)


@pytest.mark.parametrize("text", ["US10 MORE THAN EVER", "x[1::2] and std::a::b", "at 12:30:45 sharp", "a:b:c:d:e"])
def test_plain_text_stays(text):
    assert replace_entities(text, "k") == (text, [])


def test_windows_hold_the_target_mixture(spark):
    rows = [(i, "ab"[i % 2], "word " * 60) for i in range(400)] + [(400, None, "no source")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack_documents(docs, path, length=256, window=4, mixture={"a": 0.8, "b": 0.2}).collect()
    everything = packing.pack_documents(docs, path, length=256, window=4).collect()
    assert sum(p.length for p in pieces) == sum(p.length for p in everything)
    total = {"a": 0, "b": 0}
    for p in pieces:
        if p.sequence_id < 48 and p.doc_id < 400:
            total["ab"[p.doc_id % 2]] += p.length
    assert abs(total["a"] / sum(total.values()) - 0.8) < 0.03
    assert max(pieces, key=lambda p: (p.sequence_id, p.offset)).doc_id == 400, "sources without a target come last"


def test_columns_keep_their_values_in_all_stages(spark, monkeypatch):
    model = QualityModel(np.zeros((BUCKETS, 1), np.float32), np.zeros(1), np.zeros(1), 10.0, 1.0)
    monkeypatch.setattr(corpus_pipeline.queries, "quality_model", lambda *_: model)
    names = ["row_key", "score", "n_bytes", "replaced", "spans", "repeat", "column_0", "_row_key", "text_key"]
    docs = spark.createDataFrame([(i, f"{i} is a text of its own", *[f"{n} {i}" for n in names]) for i in range(5)],
                                 ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect())), stage.__name__
