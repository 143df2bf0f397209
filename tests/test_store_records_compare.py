"""Versioned store, delimited records and the keyed comparison."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from orderflow.sources import delimited
from orderflow.sources.delimited import read_records, write_records
from orderflow.sources.runs import write_run


def test_failed_write_leaves_previous_version(spark, store):
    store.write("t", spark.range(3))
    bad = spark.range(5).select((F.col("id") / F.when(F.col("id") < 10, F.lit(0)).otherwise(1)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 3


def test_append_and_overwrite_versions(spark, store):
    store.write("t", spark.range(2))
    store.append("t", spark.range(3))
    assert store.read("t").count() == 5
    store.write("t", spark.range(1))
    assert store.read("t").count() == 1
    again = type(store)(spark, store.root)
    assert again.read("t").count() == 1 and again.version("t") == 3


def test_stored_tables_are_compressed(spark, store):
    store.write("t", spark.range(3))
    store.link("u", ["t"], new_rows=spark.range(3, 5))
    write_run(spark.range(3), f"{store.root}/runs", 1)
    files = glob.glob(f"{store.root}/[tur]*/**/*.parquet", recursive=True)
    assert len(files) > 2 and all(".zstd." in f for f in files)


def test_records_round_trip(spark):
    # Made-up rows: a NULL, an empty string, text with the separator and with a line break.
    schema = "k long, name string, amount decimal(12,2), ts timestamp_ntz, d date"
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    rows = [(1, None, D("1.50"), ts, dt.date(2025, 1, 2)), (2, "", D("0.00"), None, None),
            (3, "a|b", D("2.00"), ts, None), (4, "line\nbreak", None, ts, None), (5, " pad ", D("-3.10"), ts, None),
            (6, "Ünïcode 王 \\ \"q\"", D("9.99"), ts, None)]
    df = spark.createDataFrame(rows, schema)
    base = tempfile.mkdtemp(prefix="records-")
    written = write_records(df, f"{base}/data", f"{base}/rejects", ["k"], ["name", "amount", "ts", "d"])
    assert (written.written, written.rejected) == (4, 2)
    back = sorted(tuple(r) for r in read_records(spark, f"{base}/data", df.schema).collect())
    assert back == [(1, None, D("1.50"), ts, dt.date(2025, 1, 2)), (2, None, D("0.00"), None, None),
                    (5, " pad ", D("-3.10"), ts, None), (6, "Ünïcode 王 \\ \"q\"", D("9.99"), ts, None)]
    assert sorted(r.k for r in spark.read.parquet(f"{base}/rejects").collect()) == [3, 4]


def test_records_are_compressed_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(delimited, "FILE_RECORDS", 40)
    base = tempfile.mkdtemp(prefix="records-")
    write_records(spark.range(100).coalesce(1).selectExpr("id k", "'x' name"), f"{base}/data", f"{base}/rejects", ["k"], ["name"])
    files = [gzip.open(f, "rt").read().splitlines() for f in sorted(glob.glob(f"{base}/data/part-*"))]
    assert [len(f) for f in files] == [40, 40, 20]
    assert [line for f in files for line in f] == [f"{k}|x" for k in range(100)]
