"""Streaming jobs give the batch answer whatever the arrival order, and a
restart resumes without loss or double counting.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.operators.incremental import incremental_load, latest_per_key
from orderflow.schemas import RAW_ORDER, RAW_ORDER_ITEM, RAW_PAYMENT, staged_columns
from orderflow.sources.store import TableStore
from orderflow.streaming import jobs as streams

T = dt.datetime(2025, 3, 1, 8, 0, 0)


def _write(folder: str, name: str, rows: list[tuple], schema) -> None:
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
             "timestamp_ntz": pa.timestamp("us"), "decimal(10,2)": pa.decimal128(10, 2),
             "decimal(12,2)": pa.decimal128(12, 2)}
    arrays = [pa.array(list(c), type=types[f.dataType.simpleString()]) for c, f in zip(cols, schema.fields)]
    pq.write_table(pa.Table.from_arrays(arrays, names=schema.fieldNames()), f"{folder}/{name}.parquet")


ORDERS = [
    (1, 10, T.date(), "OPEN", "WEB", T, T, 1),
    (1, 10, T.date(), "SHIPPED", "WEB", T, T + dt.timedelta(hours=5), 2),
    (1, 10, T.date(), "DELIVERED", "WEB", T, T + dt.timedelta(days=2), 3),
    (1, 10, T.date(), "DELIVERED", "WEB", T, T + dt.timedelta(days=2), 3),
    (2, 11, T.date(), "OPEN", None, T, None, 1),
    (2, 11, T.date(), "CANCELLED", "APP", T, T, 2),
    (3, 12, None, None, "STORE", None, T, 1),
    (3, 12, None, "open", "STORE", None, T, 1),
]


def _split(rows, parts):
    return [rows[i::parts] for i in range(parts)]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_orders_any_arrival_order(spark):
    expected = _sorted(latest_per_key(spark.createDataFrame(ORDERS, RAW_ORDER), "order_id", streams.ORDER_RANK))
    for order in (ORDERS, list(reversed(ORDERS))):
        src = tempfile.mkdtemp(prefix="src-")
        for i, chunk in enumerate(_split(order, 3)):
            _write(src, f"part{i}", chunk, RAW_ORDER)
        store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
        out = streams.latest_orders(spark, src, store, f"{store.root}/_ckpt", max_files_per_trigger=1)
        assert _sorted(out) == expected


def test_latest_orders_restart_resumes(spark):
    src = tempfile.mkdtemp(prefix="src-")
    chunks = _split(ORDERS, 3)
    _write(src, "part0", chunks[0], RAW_ORDER)
    store_root = tempfile.mkdtemp(prefix="st-")
    ckpt = f"{store_root}/_ckpt"
    streams.latest_orders(spark, src, TableStore(spark, store_root), ckpt, max_files_per_trigger=1)
    for i in (1, 2):
        _write(src, f"part{i}", chunks[i], RAW_ORDER)
    out = streams.latest_orders(spark, src, TableStore(spark, store_root), ckpt, max_files_per_trigger=1)
    expected = latest_per_key(spark.createDataFrame(ORDERS, RAW_ORDER), "order_id", streams.ORDER_RANK)
    assert _sorted(out) == _sorted(expected)


PAYMENTS = [
    (1, 100, "CARD", "PENDING", D("5.00"), None, T, 1),
    (1, 100, "CARD", "COMPLETED", D("5.00"), T, T + dt.timedelta(hours=1), 2),
    (1, 100, "CARD", "COMPLETED", D("5.00"), T, T + dt.timedelta(hours=1), 3),
    (2, 100, "WALLET", "FAILED", D("5.00"), T, T, 1),
    (2, 100, "WALLET", "FAILED", D("5.00"), T, T, 1),
    (3, 101, None, None, None, None, None, 2),
    (3, 101, None, None, None, None, None, 4),
    (4, 102, "BANK", "completed", D("1.00"), T, T, 3),
]


def test_dedup_keeps_earliest_delivery(spark):
    src = tempfile.mkdtemp(prefix="src-")
    for i, chunk in enumerate(_split(PAYMENTS, 4)):
        _write(src, f"part{i}", chunk, RAW_PAYMENT)
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    out = _sorted(streams.dedup_payments(spark, src, store, f"{store.root}/_ckpt", max_files_per_trigger=1))
    expected = {}
    for r in PAYMENTS:
        expected[r[:7]] = min(expected.get(r[:7], r[7]), r[7])
    assert out == sorted((k + (v,) for k, v in expected.items()), key=repr)


def test_status_counts_follow_current_versions(spark):
    src = tempfile.mkdtemp(prefix="src-")
    for i, chunk in enumerate(_split(list(reversed(PAYMENTS)), 3)):
        _write(src, f"part{i}", chunk, RAW_PAYMENT)
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    out = dict((r[0], r[1]) for r in streams.payment_status_counts(
        spark, src, store, f"{store.root}/_ckpt", max_files_per_trigger=1).collect())
    assert out == {"COMPLETED": 1, "FAILED": 1, None: 1, "completed": 1}


def test_stream_staging_equals_batch_loads(spark):
    rows = [(1, 11, "P1", 1, D("1.00"), D("1.00"), T, 1), (1, 12, "P2", 1, D("2.00"), D("2.00"), T, 1),
            (1, 11, "P1", 2, D("1.00"), D("2.00"), T + dt.timedelta(days=1), 2),
            (2, 21, "P1", 1, D("3.00"), D("3.00"), T - dt.timedelta(days=1), 3),
            (2, 22, "P3", 1, D("4.00"), D("4.00"), T + dt.timedelta(days=2), 4)]
    src = tempfile.mkdtemp(prefix="src-")
    chunks = [rows[:2], rows[2:4], rows[4:]]
    for i, chunk in enumerate(chunks):
        _write(src, f"part{i}", chunk, RAW_ORDER_ITEM)
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    out = streams.stage_order_items(spark, src, store, f"{store.root}/_ckpt", max_files_per_trigger=1)
    cols = staged_columns("raw_order_item_src")
    existing = None
    for chunk in chunks:
        step = incremental_load(spark.createDataFrame(chunk, RAW_ORDER_ITEM).select(*cols), existing, "item_id")
        existing = spark.createDataFrame(step.table.collect(), step.table.schema)
    assert _sorted(out) == _sorted(existing)
    # The late row of order 2 (older than the high-water mark) is skipped.
    assert 21 not in {r.item_id for r in out.collect()}


def test_hourly_windows(spark):
    src = tempfile.mkdtemp(prefix="src-")
    rows = [(1, 1, "CARD", "COMPLETED", D("1.00"), T.replace(minute=5), T, 1),
            (2, 1, "CARD", "COMPLETED", D("2.00"), T.replace(minute=55), T, 1),
            (3, 1, "CARD", "FAILED", D("4.00"), T + dt.timedelta(hours=1), T, 1),
            (4, 1, "CARD", "COMPLETED", D("8.00"), T + dt.timedelta(hours=30), T, 1)]
    _write(src, "part0", rows, RAW_PAYMENT)
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    out = {(r.window_start, r.payment_status): (r.payments, r.amount) for r in streams.hourly_payments(
        spark, src, store, f"{store.root}/_ckpt", watermark="1 hour").collect()}
    assert out[(T, "COMPLETED")] == (2, D("3.00"))
    assert out[(T + dt.timedelta(hours=1), "FAILED")] == (1, D("4.00"))


def test_merge_on_read_compacts_without_changing_content(spark):
    from orderflow.streaming.sinks import SEQ, MergeOnReadTable

    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    table = MergeOnReadTable(store, "t", lambda df: latest_per_key(df, "id", ["v", SEQ]), compact_every=2)
    for batch_id, rows in enumerate([[(1, 1)], [(1, 5), (2, 1)], [(2, 3)], [(3, 0), (1, 2)], [(2, 9)]]):
        table.apply(spark.createDataFrame(rows, "id long, v long"), batch_id)
    assert _sorted(table.current()) == [(1, 5), (2, 9), (3, 0)]
    assert len(store.folders("t")) <= 2
