"""Joins that stay balanced when one key holds a large share of the rows.

A guest-checkout customer can own a few percent of all orders.  A plain
shuffle join sends every one of its rows to one task.  :func:`hot_key_join`
finds such keys with Spark's one-pass frequent-items sketch and spreads their
rows over many tasks: each large-side row gets a salt from its own content,
and the small side's rows for these keys are repeated once per salt.  Which
keys count as hot only changes the route a row takes, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding at least this share of the large side's rows is split off;
# by default the share is two partitions' fair share (see :func:`hot_share`).
HOT_SHARE = 0.01
MIN_HOT_SHARE = 1e-4
# Tasks over which the rows of one hot key are spread.
SPREAD = 32


def hot_share(df: DataFrame) -> float:
    """Share of rows above which one key overloads a shuffle partition: twice
    the fair share ``1 / spark.sql.shuffle.partitions``, between
    :data:`MIN_HOT_SHARE` and :data:`HOT_SHARE`.  More partitions mean a
    lower threshold and a longer (still bounded, at most ``1 / share``)
    list of hot keys."""
    try:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return HOT_SHARE
    return min(HOT_SHARE, max(MIN_HOT_SHARE, 2.0 / max(partitions, 1)))


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> list:
    """Values of ``key`` holding at least ``share`` of the rows.

    Spark's frequent-items sketch has no false negatives and proposes at most
    ``1 / share`` candidates, so the list is bounded whatever the data size.
    One more pass counts every candidate exactly and drops the false
    positives.
    """
    share = hot_share(df) if share is None else share
    keys = df.select(key)
    row = keys.filter(F.col(key).isNotNull()).stat.freqItems([key], support=share).first()
    candidates = [v for v in (row[0] or []) if v is not None] if row else []
    if not candidates:
        return []
    # One grouped count: each candidate is its own group, every other row
    # falls into the NULL group, so the groups also sum to the total.
    grouped = keys.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias("_k")).count().collect()
    total = sum(r["count"] for r in grouped)
    return [r["_k"] for r in grouped if r["_k"] is not None and r["count"] >= share * total]


def hot_key_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner",
                 share: float | None = None, spread: int = SPREAD, hot: list | None = None) -> DataFrame:
    """``large.join(small, key, how)`` with the rows of ``large``'s hot keys
    spread over ``spread`` tasks each.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (``large``
    is the left side).  Any number of small-side rows may match a hot key.
    ``hot`` skips the detection when the caller already knows the hot keys.
    """
    hot = hot_keys(large, key, share) if hot is None else hot
    if not hot:
        return large.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted = large.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*large.columns), F.lit(spread))).otherwise(0).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(small.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt")
