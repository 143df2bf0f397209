"""Golden cases of the scalar expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.functions import (
    concat_key,
    concat_labelled,
    datediff_days,
    datediff_minutes,
    round_money,
    surrogate_key,
    surrogate_key_text,
    value_segment,
)
from orderflow.functions.expressions import revenue_impact


def test_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23, 59, 59), dt.datetime(2025, 1, 2, 0, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(datediff_minutes("a", "b").alias("m"), datediff_days("a", "b").alias("d"),
                    datediff_minutes("b", "a").alias("rm"), datediff_days("b", "a").alias("rd")).first()
    assert (row.m, row.d, row.rm, row.rd) == (1, 1, -1, -1)


def test_minutes_ignore_session_zone_and_dst(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 1, 30, 10), dt.datetime(2025, 3, 9, 2, 30, 5))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(datediff_minutes("a", "b")).first()[0] == 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_concat_key_collides_and_nulls(spark):
    df = spark.createDataFrame([(1, "23"), (12, "3"), (1, None)], "o long, p string")
    assert [r[0] for r in df.select(concat_key("o", "p")).collect()] == ["123", "123", None]


def test_labelled_text(spark):
    df = spark.createDataFrame([(1, "P1"), (2, None)], "o long, p string")
    got = [r[0] for r in df.select(concat_labelled(("ORDER_ID", F.col("o")), ("PROD", F.col("p")))).collect()]
    assert got == ["ORDER_ID=1|PROD=P1", None]


def test_surrogate_key_of_batch_zero(spark):
    df = spark.createDataFrame([(0, "TGT_SALES")], "e long, t string")
    row = df.select(F.md5(surrogate_key_text("e", "t")).alias("h"), surrogate_key("e", "t").alias("k")).first()
    assert row.h == "07b13a6b8236d750f4a54aed685de494"
    assert row.k == 34643028910239093


def test_surrogate_key_null_marker(spark):
    df = spark.createDataFrame([(None, "x")], "e long, t string")
    assert df.select(surrogate_key_text("e", "t")).first()[0] == "_dbt_utils_surrogate_key_null_-x"


def test_value_segment_edges(spark):
    vals = ["49.99", "50.00", "200.00", "200.01", None, "0.01"]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in vals], "a decimal(12,2)")
    got = [r[0] for r in df.select(value_segment("a")).collect()]
    assert got == ["LOW_VALUE", "MID_VALUE", "MID_VALUE", "HIGH_VALUE", "LOW_VALUE", "LOW_VALUE"]


def test_revenue_impact_three_valued(spark):
    df = spark.createDataFrame(
        [("CANCELLED", None), ("OPEN", "FAILED"), ("OPEN", "COMPLETED"), ("OPEN", None), (None, "COMPLETED"),
         ("cancelled", "completed")], "o string, p string")
    got = [r[0] for r in df.select(revenue_impact("o", "p")).collect()]
    assert got == ["REVENUE_LOST", "REVENUE_LOST", "REVENUE_REALIZED", "REVENUE_PENDING", "REVENUE_REALIZED",
                   "REVENUE_PENDING"]
