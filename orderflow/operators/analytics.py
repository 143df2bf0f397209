"""Reports over the order fact and the staged tables.

All are grouped aggregations with map-side partial aggregation.  Where a
report needs several distinct counts, rows are first reduced to one per
(group, order), so no multi-distinct expand multiplies the input and a hot
customer or product is combined on the map side like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.expressions import value_segment

REALIZED = "REVENUE_REALIZED"
PENDING = "REVENUE_PENDING"
LOST = "REVENUE_LOST"


def _n() -> Column:
    return F.count(F.lit(1))


def _sum_or_zero(c: Column, dtype: str = "decimal(22,2)") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def value_segment_counts(items: DataFrame) -> DataFrame:
    seg = items.select(value_segment("amount").alias("order_value_segment"), "amount")
    return seg.groupBy("order_value_segment").agg(
        _n().alias("item_rows"), F.sum("amount").cast("decimal(22,2)").alias("amount_sum"))


def revenue_impact_summary(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("revenue_impact_status", "order_id").agg(
        _n().alias("r"), F.sum("line_item_amount").alias("a"), F.sum("gross_amount").alias("g"))
    return per_order.groupBy("revenue_impact_status").agg(
        F.sum("r").alias("fact_rows"), _n().alias("orders"),
        F.sum("a").cast("decimal(22,2)").alias("line_amount"), F.sum("g").cast("decimal(24,2)").alias("gross_amount"))


def revenue_by_country_month(fact: DataFrame) -> DataFrame:
    realized = fact.filter(F.col("revenue_impact_status") == REALIZED).select(
        "country_code", F.trunc("order_date", "month").alias("order_month"), "order_id", "gross_amount")
    per_order = realized.groupBy("country_code", "order_month", "order_id").agg(
        _n().alias("r"), F.sum("gross_amount").alias("g"))
    return per_order.groupBy("country_code", "order_month").agg(
        _n().alias("orders"), F.sum("r").alias("fact_rows"), F.sum("g").cast("decimal(24,2)").alias("gross_amount"))


def _amount_if(status: str) -> Column:
    return F.when(F.col("revenue_impact_status") == status, F.col("line_item_amount"))


def daily_order_revenue(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("order_date", "order_id").agg(
        _n().alias("r"), F.sum(_amount_if(REALIZED)).alias("ra"),
        F.sum(_amount_if(PENDING)).alias("pa"), F.sum(_amount_if(LOST)).alias("la"))
    return per_order.groupBy("order_date").agg(
        _n().alias("orders"), F.sum("r").alias("fact_rows"),
        _sum_or_zero(F.col("ra")).alias("realized_amount"), _sum_or_zero(F.col("pa")).alias("pending_amount"),
        _sum_or_zero(F.col("la")).alias("lost_amount"))


def channel_payment_mix(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("channel", "payment_mode", "order_id").agg(
        _n().alias("r"), F.sum("line_item_amount").alias("a"))
    groups = per_order.groupBy("channel", "payment_mode").agg(
        F.sum("r").alias("fact_rows"), _n().alias("orders"), F.sum("a").cast("decimal(22,2)").alias("line_amount"))
    total = fact.agg(_n().alias("_total"))
    return groups.crossJoin(F.broadcast(total)).select(
        "channel", "payment_mode", "fact_rows", "orders", "line_amount",
        (F.col("fact_rows").cast("double") / F.col("_total").cast("double")).alias("share_of_rows"))


def customer_order_totals(fact: DataFrame) -> DataFrame:
    realized = F.col("revenue_impact_status") == REALIZED
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.max(realized.cast("int")).alias("is_realized"),
        F.sum(F.when(realized, F.col("line_item_amount"))).alias("ra"),
        F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    return per_order.groupBy("customer_id").agg(
        _n().alias("orders"), F.sum("is_realized").cast("long").alias("realized_orders"),
        _sum_or_zero(F.col("ra")).alias("realized_amount"),
        F.min("d0").alias("first_order_date"), F.max("d1").alias("last_order_date"))


def top_products_by_revenue(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest realized line amount; ties by code."""
    realized = fact.filter((F.col("revenue_impact_status") == REALIZED) & F.col("product_code").isNotNull()
                           & F.col("line_item_amount").isNotNull())
    per_order = realized.groupBy("product_code", "order_id").agg(
        _n().alias("r"), F.sum("line_item_amount").alias("a"))
    per_product = per_order.groupBy("product_code").agg(
        F.sum("a").cast("decimal(22,2)").alias("realized_amount"), F.sum("r").alias("fact_rows"), _n().alias("orders"))
    order = [F.col("realized_amount").desc(), F.col("product_code").asc()]
    top = per_product.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_code", "realized_amount", "fact_rows", "orders")


def failed_payment_rate_by_mode(fact: DataFrame) -> DataFrame:
    paid = fact.filter(F.col("payment_status").isNotNull())
    return paid.groupBy("payment_mode", "channel").agg(
        _n().alias("paid_rows"), F.count_if(F.col("payment_status") == "FAILED").alias("failed_rows")
    ).withColumn("failure_rate", F.col("failed_rows").cast("double") / F.col("paid_rows").cast("double"))


def pay_latency_stats_by_channel(fact: DataFrame) -> DataFrame:
    paid = fact.filter(F.col("pay_latency_minutes").isNotNull())
    return paid.groupBy("channel").agg(
        _n().alias("paid_rows"), F.avg("pay_latency_minutes").cast("double").alias("avg_minutes"),
        F.min("pay_latency_minutes").alias("min_minutes"), F.max("pay_latency_minutes").alias("max_minutes"))


def pay_latency_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per payment mode from Spark's
    mergeable quantile summaries; rank error at most ``1 / accuracy``."""
    paid = fact.filter(F.col("pay_latency_minutes").isNotNull())
    q = F.percentile_approx("pay_latency_minutes", [0.5, 0.9, 0.99], accuracy)
    return paid.groupBy("payment_mode").agg(_n().alias("n"), q.alias("_q")).select(
        "payment_mode", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_customers_per_country_approx(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct realized customers per country from mergeable HLL sketches.

    At this size the sketch keeps exact coupon lists for small groups and has
    about 0.8% relative error for large ones; only sketches cross the shuffle.
    """
    realized = fact.filter(F.col("revenue_impact_status") == REALIZED)
    return realized.groupBy("country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("long").alias("customers_est"),
        _n().alias("fact_rows"))


def heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all line rows.

    Spark's one-pass frequent-items sketch at half the share proposes at most
    ``2 / share`` candidates with no false negatives; one more pass counts the
    candidates exactly, so reported counts are exact and nothing below
    ``share`` is reported.
    """
    support = share / 2
    row = items.select("product_code").stat.freqItems(["product_code"], support).first()
    candidates = [c for c in (row[0] or []) if c is not None] if row else []
    total = items.agg(_n().alias("_total"))
    counts = items.filter(F.col("product_code").isin(candidates)).groupBy("product_code").agg(_n().alias("est_rows"))
    return counts.crossJoin(F.broadcast(total)).filter(
        F.col("est_rows").cast("double") >= F.lit(share) * F.col("_total").cast("double")
    ).select("product_code", "est_rows")
