"""Staging writes only what a run loads, and a repeated run replaces its own rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators.incremental import upsert_by_key
from orderflow.operators.marts import kept_by_key
from orderflow.jobs import two_run_load
from orderflow.plans.staging import STAGED, stage_table, staged_table
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import RUN, UpsertedRuns, of_keys, read_runs

ROWS = "id long, value string"


def test_upserted_runs_equal_successive_upserts(spark, tmp_path):
    loads = [[(1, "a"), (1, "a"), (2, "b"), (None, "x"), (3, None)], [], [(2, "c"), (2, "d"), (None, "x")],
             [(1, "e"), (4, None)], [(2, "f")]]
    schema = spark.createDataFrame([], ROWS).schema
    table = UpsertedRuns(spark, str(tmp_path / "t"), schema, "id")
    assert table.written(before=1) is None
    expected = spark.createDataFrame([], schema)
    for run, rows in enumerate(loads, 1):
        load = spark.createDataFrame(rows, schema)
        table.write(run, load)
        expected = upsert_by_key(expected, load, ["id"])
        assert Counter(table.read().collect()) == Counter(expected.collect()), run
        assert table.count(upto=run) == expected.count()
    assert Counter(map(tuple, table.read(upto=2).collect())) == Counter(loads[0])
    table.write(5, spark.createDataFrame(loads[4], schema))
    assert Counter(table.read().collect()) == Counter(expected.collect()), "a repeated run replaces what it had written"


@pytest.mark.parametrize("raw_name", list(STAGED))
def test_a_small_delivery_writes_few_rows(spark, data_dir, store, raw_name):
    raw = RawTables.load(spark, f"{data_dir}/sf0.001")
    before_last, last = [r[0] for r in raw.batches.select("etl_nr").orderBy(F.desc("etl_nr")).limit(2).collect()][::-1]
    stage_table(store, raw, raw_name, 1, before_last)
    stored = stage_table(store, raw, raw_name, 2, last, since=before_last).stored.collect()
    table = staged_table(store, raw, raw_name)
    sizes = dict(read_runs(spark, table.path, table.schema).groupBy(RUN).count().collect())
    assert sizes.get(2, 0) < sizes[1] / 4
    again = stage_table(store, raw, raw_name, 2, last, since=before_last).stored
    assert Counter(stored) == Counter(again.collect()), "a repeated load changes nothing"


def test_readers_look_up_replaced_keys_only(spark, tmp_path):
    """A later run that brings mostly new keys stores just those that it replaces."""
    schema = spark.createDataFrame([], ROWS).schema
    table = UpsertedRuns(spark, str(tmp_path / "t"), schema, "id")
    table.write(1, spark.range(100).selectExpr("id", "'a' value"))
    table.write(2, spark.range(98, 500).selectExpr("id", "'b' value"))
    assert {r.id for r in spark.read.parquet(f"{table.path}_replaced").collect()} == {98, 99}
    assert dict(table.read().groupBy("value").count().collect()) == {"a": 98, "b": 402}


def test_stored_rows_are_not_shuffled_for_the_keys_of_a_delivery(spark):
    """However large the stored table is, only the delivery's keys are moved."""
    stored, news = spark.range(1000).withColumn("value", F.lit("a")), spark.createDataFrame([(1,), (1,), (5,), (2000,)], "id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = of_keys(stored, news)
        assert {r.id for r in found.collect()} == {1, 5}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_kept_rows_are_those_without_a_key_or_gone_from_the_rebuild(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], ROWS)
    absent = []
    kept = kept_by_key(stored, spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], ROWS), ["id"], lambda keys: absent.append(keys) or keys)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "a"), (1, "b"), (None, "d")])
    assert absent[0].columns == ["id"] and absent[0].count() == 1


def test_published_sales_are_the_stored_rollup_and_the_orders_it_lacks(spark, data_dir):
    load = two_run_load(spark, f"{data_dir}/sf0.001")
    published = load.publish_sales("upsert")
    rebuilt = load.store.read("int_sales_order_run2")
    assert set(load.store.folders("int_sales_order_run2")) < set(load.store.folders("tgt_sales")), "linked, not computed or written again"
    expected = upsert_by_key(load.rollup(1), rebuilt, ["order_id"])
    assert Counter(published.collect()) == Counter(expected.select(*published.columns).collect())
