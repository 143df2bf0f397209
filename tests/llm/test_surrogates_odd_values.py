"""Surrogates for long values and for names of many forms. All names and secrets are made up."""

from __future__ import annotations

import time

import pytest

from orderflow.llm.surrogates import next_of_shape, replace_entities


@pytest.mark.parametrize("text, hidden", [
    ("Mr. Ludwig van Winkelbach came. Winkelbach left.", ["Ludwig", "Winkelbach"]),
    ("Mr. Juan Carlos Maria Cruzado came", ["Juan", "Carlos", "Maria", "Cruzado"]),
    ("Mr. O'Drovan and Dr. J. Smithers met Prof. von Stolzen", ["Drovan", "Smithers", "Stolzen"]),
    ("Dr. 王 小明 left", ["王", "小明"]),
    ("господин Иван Дровский ушёл", ["Иван", "Дровский"]),
])
def test_whole_names_are_replaced(text, hidden):
    new, found = replace_entities(text, "k")
    assert not [name for name in hidden if name in new]
    assert found and replace_entities(text, "k")[0] == new


def test_what_follows_a_name_stays():
    assert replace_entities("Mr. Smithers The end", "k")[0].endswith(" The end")
    assert " and Mrs. " in replace_entities("Mr. Smithers and Mrs. Smithers", "k")[0]


@pytest.mark.parametrize("text, places", [
    ("a" * 1_000_000, 0), ("z1" * 500_000 + "@", 0), ("token = " + "Ab3d" * 25_000, 1), ("0123456789abcdef" * 6_000, 1),
    ("Mr x " * 100_000, 0), ("a@" * 200_000, 0)])
def test_long_runs_take_little_time(text, places):
    start = time.perf_counter()
    new, found = replace_entities(text, "k")
    assert len(found) == places and len(new) == len(text) and (new != text) == bool(places)
    assert time.perf_counter() - start < 5


def test_long_values_stay_distinct():
    values = ["x1" * 300 + end for end in ("a", "b", "c")] + ["y" + "x1" * 300, "x1" * 300]
    assert len({next_of_shape(v, "k") for v in values}) == len(values)
    assert all(next_of_shape(v, "k") != v for v in values)
