"""A reopened store reads what the store that wrote it reads."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from orderflow.operators.profiling import column_profile
from orderflow.sources.store import TableStore


def test_reopened_link_keeps_all_parts(spark):
    for _ in range(4):
        root = tempfile.mkdtemp(prefix="orderflow-store-")
        store = TableStore(spark, root)
        store.write("part", spark.range(5))
        with store.transaction():
            store.link("whole", ["part"], spark.range(5, 8))
            store.append("part", spark.range(8, 10))
        again = TableStore(spark, root)
        assert sorted(r.id for r in again.read("whole").collect()) == list(range(8))
        assert again.read("part").count() == 7


def test_profile_of_an_empty_table(spark):
    rows = column_profile(spark.range(0).select("id", F.lit("x").alias("name")), "none").collect()
    assert sorted((r.column_name, r.row_count, r.null_count, r.distinct_count) for r in rows) == [
        ("id", 0, 0, 0), ("name", 0, 0, 0)]
