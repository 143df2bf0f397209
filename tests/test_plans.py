"""Physical plans: no Python evaluation, filters and projections reach the scans."""

from __future__ import annotations

import tempfile
from orderflow.operators import marts
from orderflow.operators.incremental import incremental_load
from orderflow.schemas import staged_columns
from orderflow.sources.raw import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_water_filter_reaches_the_scan(spark, data_dir):
    raw = RawTables.load(spark, f"{data_dir}/sf0.001")
    cols = staged_columns("raw_order_item_src")
    existing = raw.upto(20241202001).items.select(*cols)
    step = incremental_load(raw.items.select(*cols), existing, "item_id")
    text = _plan(step.table)
    assert "GreaterThan(updated_ts," in text
    assert "LessThanOrEqual(etl_nr,20241202001)" in text


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    raw = RawTables.load(spark, f"{data_dir}/sf0.001")
    fact = marts.order_line_fact(raw.orders, raw.customers, raw.items, raw.payments)
    text = _plan(fact.select("order_id", "payment_status"))
    assert "email_id" not in text and "payment_amount" not in text
