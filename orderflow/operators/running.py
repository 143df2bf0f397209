"""Running numbers and totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds a row's place in its partition in the lower bits.
_PLACE_BITS = 33


def running_totals(rows: DataFrame, group: str, order: list[str], amount: str, number: str, total: str,
                   save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with their place in their group (from 1) as ``number`` and the sum of ``amount``
    up to and including them as ``total``, in the given order (null first).  ``group`` is never null.

    All rows are cut into ranges of about equal size, so a large group is spread over many tasks:
    each range is summed by itself, and the ranges before it in the group add their totals.
    ``save`` stores the ranges and returns a fresh read, so that they stay the same if a task
    is repeated."""
    cut = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = save(cut.withColumn("_id", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_id", _PLACE_BITS))
    inside = Window.partitionBy(group, "_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    starts = sums.select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum"))
    return rows.withColumn(number, F.count(F.lit(1)).over(inside)).withColumn(total, F.sum(amount).over(inside)).join(
        starts, [group, "_range"]).withColumn(number, F.col(number) + F.col("_n")).withColumn(
        total, F.col(total) + F.col("_sum")).drop("_id", "_range", "_n", "_sum")
