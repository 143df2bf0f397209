"""High-water-mark loads, keyed upserts and latest-version loads."""

from __future__ import annotations

import datetime as dt

import pytest

from orderflow.operators.incremental import (
    DuplicateKeyError,
    full_load,
    incremental_load,
    latest_per_key,
    upsert_by_key,
    upsert_with_policy,
)

SCHEMA = "id long, v string, updated_ts timestamp_ntz"
T = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_strictly_newer_rows_load(spark):
    existing = spark.createDataFrame([(1, "a", T), (2, "b", T - dt.timedelta(days=1))], SCHEMA)
    source = spark.createDataFrame(
        [(3, "older", T - dt.timedelta(days=2)), (4, "equal", T), (1, "newer", T + dt.timedelta(hours=1)),
         (5, "untimed", None)], SCHEMA)
    step = incremental_load(source, existing, "id")
    assert _rows(step.loaded) == [(1, "newer", T + dt.timedelta(hours=1))]
    assert _rows(step.table) == [(1, "newer", T + dt.timedelta(hours=1)), (2, "b", T - dt.timedelta(days=1))]


def test_empty_target_loads_everything(spark):
    existing = spark.createDataFrame([], SCHEMA)
    source = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", T)], SCHEMA)
    assert incremental_load(source, existing, "id").table.count() == 3
    assert incremental_load(source, None, "id").table.count() == 3


def test_target_without_times_loads_nothing(spark):
    existing = spark.createDataFrame([(1, "a", None)], SCHEMA)
    source = spark.createDataFrame([(2, "b", T)], SCHEMA)
    assert _rows(incremental_load(source, existing, "id").table) == [(1, "a", None)]


def test_lookback_reloads_late_rows(spark):
    existing = spark.createDataFrame([(1, "a", T)], SCHEMA)
    source = spark.createDataFrame([(2, "late", T - dt.timedelta(days=3)), (3, "old", T - dt.timedelta(days=9))], SCHEMA)
    step = incremental_load(source, existing, "id", lookback=dt.timedelta(days=7))
    assert [r.id for r in step.loaded.collect()] == [2]


def test_payment_change_with_same_time_loads(spark):
    existing = spark.createDataFrame([(1, "PENDING", T)], SCHEMA)
    source = spark.createDataFrame([(1, "COMPLETED", T)], SCHEMA)
    assert _rows(full_load(source, existing, "id").table) == [(1, "COMPLETED", T)]


def test_upsert_keeps_bags_and_null_keys(spark):
    existing = spark.createDataFrame([(1, "old", T), (None, "nokey", T), (2, "keep", T)], SCHEMA)
    batch = spark.createDataFrame([(1, "new", T), (1, "new", T), (None, "nokey2", T)], SCHEMA)
    out = _rows(upsert_by_key(existing, batch, ["id"]))
    assert out == sorted([(1, "new", T), (1, "new", T), (None, "nokey", T), (None, "nokey2", T), (2, "keep", T)],
                         key=repr)


def test_upsert_is_idempotent_for_keyed_rows(spark):
    existing = spark.createDataFrame([(1, "a", T), (2, "b", T)], SCHEMA)
    batch = spark.createDataFrame([(2, "c", T), (3, "d", T)], SCHEMA)
    once = upsert_by_key(existing, batch, ["id"])
    twice = upsert_by_key(once, batch, ["id"])
    assert _rows(once) == _rows(twice)


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (1, "y", T), (1, "a", T), (2, None, T), (2, "z", T), (3, "dup", T), (3, "dup", T)], SCHEMA)
    out = _rows(latest_per_key(df, "id", ["updated_ts", "v"]))
    assert out == [(1, "y", T), (2, "z", T), (3, "dup", T)]


def test_duplicate_policies(spark):
    existing = spark.createDataFrame([(1, "a", T), (2, "b", T)], SCHEMA)
    batch = spark.createDataFrame([(1, "x", T), (1, "y", T + dt.timedelta(hours=1)), (None, "n", T)], SCHEMA)
    assert len(_rows(upsert_with_policy(existing, batch, ["id"]))) == 4
    with pytest.raises(DuplicateKeyError):
        upsert_with_policy(existing, batch, ["id"], "error")
    latest = _rows(upsert_with_policy(existing, batch, ["id"], "latest", ["updated_ts"]))
    assert latest == sorted([(1, "y", T + dt.timedelta(hours=1)), (2, "b", T), (None, "n", T)], key=repr)
    unique = spark.createDataFrame([(3, "z", T)], SCHEMA)
    assert len(_rows(upsert_with_policy(existing, unique, ["id"], "error"))) == 3


def test_latest_of_a_two_column_key(spark):
    schema = "order_id long, product string, v long"
    existing = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (2, None, 0)], schema)
    batch = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (2, None, 1), (2, None, 2)], schema)
    out = upsert_with_policy(existing, batch, ["order_id", "product"], "latest", ["v"])
    assert sorted((r.order_id, r.product or "", r.v) for r in out.collect()) == [
        (1, "a", 2), (1, "b", 0), (2, "", 0), (2, "", 1), (2, "", 2)]
