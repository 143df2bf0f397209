"""The hot-key split join equals the plain join, with one key holding a third
of the rows (made-up ids)."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from orderflow.operators.joins import hot_key_join, hot_keys


@pytest.fixture(scope="module")
def frames(spark):
    large = spark.range(3000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).cast("long").alias("k"))
    small = spark.createDataFrame([(7, "hot-a"), (7, "hot-b"), (1, "one"), (2, "two"), (None, "null"), (999, "none")],
                                  "k long, name string")
    return large, small


def test_finds_the_hot_key(frames):
    large, _ = frames
    assert hot_keys(large, "k", share=0.05) == [7]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_plain_join(frames, how):
    large, small = frames
    got = hot_key_join(large, small, "k", how, share=0.05)
    want = large.join(small, "k", how)
    assert got.columns == want.columns
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_hot_rows_are_spread(frames):
    large, small = frames
    rows = hot_key_join(large, small, "k", "left_semi", share=0.05, spread=4)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and rows.where("k = 7").count() == large.where("k = 7").count()


def test_many_matching_rows_stay_split(spark, frames):
    large, _ = frames
    many = spark.range(50).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("match"))
    got = hot_key_join(large, many, "k", share=0.05)
    assert "_salt" in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == large.join(many, "k").count() == 50 * large.where("k = 7").count()
