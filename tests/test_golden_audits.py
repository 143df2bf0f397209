"""The fact, rollup, publication and audits on hand-made orders."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

import golden
from orderflow.operators import marts, quality


def test_fact_rows_and_values(spark):
    fact = marts.order_line_fact(*golden.frames(spark))
    rows = {(r.order_id, r.product_code, r.payment_status): r for r in fact.collect()}
    assert fact.count() == 11
    o1 = rows[(1, "P1", "COMPLETED")]
    assert (o1.tax_amount, o1.gross_amount, o1.revenue_impact_status) == (D("10.00"), D("115.00"), "REVENUE_REALIZED")
    segs = sorted((r.line_item_amount, r.order_value_segment) for r in fact.filter("order_id = 2").collect())
    assert [s for _, s in segs] == ["LOW_VALUE", "MID_VALUE", "MID_VALUE", "HIGH_VALUE"]
    assert all(r.pay_latency_minutes is None and r.revenue_impact_status == "REVENUE_PENDING"
               for r in fact.filter("order_id = 2").collect())
    o5 = fact.filter("order_id = 5").first()
    assert (o5.order_value_segment, o5.revenue_impact_status, o5.tax_amount, o5.gross_amount) == (
        "LOW_VALUE", "REVENUE_LOST", None, None)
    assert fact.filter("order_id = 7").count() == 0
    assert fact.filter("order_id = 3").select("fct_order_sk").distinct().count() == 1
    assert fact.filter("order_id = 1").first().pay_latency_minutes == 5


def test_gross_slice(spark):
    fact = marts.order_line_fact(*golden.frames(spark))
    assert tuple(quality.gross_slice(fact).first()) == ("F", 1, 11)
    assert tuple(quality.gross_slice(fact.limit(0)).first()) == ("P", 0, 0)


def test_rollup_fanout(spark):
    rollup = marts.sales_rollup(*golden.frames(spark))
    rows = {(r.order_id, r.payment_status): r.total_amount for r in rollup.collect()}
    assert rows[(3, "COMPLETED")] == D("60.00")
    assert rows[(4, "FAILED")] == D("80.00") and rows[(4, "COMPLETED")] == D("80.00")
    assert rows[(5, "COMPLETED")] is None
    assert 2 not in {k[0] for k in rows} and 7 not in {k[0] for k in rows}
    deduped = {(r.order_id, r.payment_status): r.total_amount
               for r in marts.sales_rollup(*golden.frames(spark), dedupe_payments=True).collect()}
    assert deduped[(3, "COMPLETED")] == D("30.00")
