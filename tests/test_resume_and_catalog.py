"""Jobs that continue in a kept folder, and loads from catalog tables."""

from __future__ import annotations

import tempfile
from collections import Counter

from orderflow import jobs
from orderflow.plans.two_runs import TwoRunLoad
from orderflow.sources.raw import RawTables
from orderflow.sources.store import TableStore


def test_jobs_continue_in_their_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (jobs.stream_payment_status_counts, jobs.stream_stage_order_items, jobs.staging_batch_replay):
        kept_in = tempfile.mkdtemp(prefix="kept-")
        first = Counter(job(spark, folder, kept_in).collect())
        entries = len(TableStore(spark, kept_in)._committed())
        assert first and Counter(job(spark, folder, kept_in).collect()) == first
        assert len(TableStore(spark, kept_in)._committed()) == entries, "nothing new, so nothing is written"


def test_load_from_catalog_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    spark.sql(f"CREATE DATABASE landing LOCATION '{tempfile.mkdtemp(prefix='landing-')}'")
    try:
        for name in ("raw_customer_src", "raw_order_src", "raw_order_item_src", "raw_payment_src", "etl_batches"):
            spark.read.parquet(f"{folder}/{name}.parquet").write.saveAsTable(f"landing.{name}")
        store = TableStore(spark, tempfile.mkdtemp(prefix="catalog-"))
        load = TwoRunLoad(store, RawTables.from_catalog(spark, "spark_catalog.landing"), jobs.FIRST_LOAD_UPTO)
        assert Counter(load.fact(2).collect()) == Counter(jobs.order_line_fact(spark, folder).collect())
    finally:
        spark.sql("DROP DATABASE landing CASCADE")
