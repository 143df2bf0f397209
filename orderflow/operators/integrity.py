"""Integrity reports: orphans, key collisions, duplicate keys and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.joins import hot_key_join


def orphans(child: DataFrame, parent: DataFrame, table_name: str, row_id: str, ref: str) -> DataFrame:
    """Distinct ``(row_id, ref)`` pairs of ``child`` whose ``ref`` no
    ``parent`` row holds.  Both sides are reduced to distinct values first;
    a hot referenced id is split off the anti join's shuffle."""
    pairs = child.select(row_id, ref).filter(F.col(ref).isNotNull()).distinct()
    parent_ids = parent.select(ref).filter(F.col(ref).isNotNull()).distinct()
    missing = hot_key_join(pairs, parent_ids, ref, "left_anti")
    return missing.select(F.lit(table_name).alias("table_name"), F.col(row_id).cast("long").alias("row_id"),
                          F.lit(ref).alias("missing_column"), F.col(ref).cast("long").alias("missing_id"))


def referential_orphans(customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    return (
        orphans(orders, customers, "raw_order_src", "order_id", "customer_id")
        .unionByName(orphans(items, orders, "raw_order_item_src", "item_id", "order_id"))
        .unionByName(orphans(payments, orders, "raw_payment_src", "payment_id", "order_id"))
    )


def fact_key_collisions(fact: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs whose concatenated key another pair
    shares.  A key is shared by few pairs, so the window groups stay small."""
    pairs = fact.filter(F.col("fct_order_sk").isNotNull()).select("fct_order_sk", "order_id", "product_code").distinct()
    counted = pairs.withColumn("pairs", F.count(F.lit(1)).over(Window.partitionBy("fct_order_sk")))
    return counted.filter(F.col("pairs") > 1).select("fct_order_sk", "order_id", "product_code", "pairs")


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Fact keys naming several rows, with distinct statuses and lines."""
    keyed = fact.filter(F.col("fct_order_sk").isNotNull())
    line = F.struct("order_id", "product_code", "quantity", "unit_price", "line_item_amount")
    return keyed.groupBy("fct_order_sk").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("payment_status").alias("payment_statuses"),
        F.count_distinct(line).alias("line_rows"),
    ).filter(F.col("fact_rows") > 1)


def payment_fanout_orders(payments: DataFrame) -> DataFrame:
    """(order, status) pairs held by several staged payment rows."""
    return payments.groupBy("order_id", "payment_status").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.count_distinct("payment_id").alias("distinct_payments")
    ).filter(F.col("payment_rows") > 1).select("order_id", "payment_status", "payment_rows", "distinct_payments")


def unpaid_orders_missing_from_sales(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("line_item_amount").cast("decimal(22,2)").alias("line_amount"))
    return per_order.join(rollup.select("order_id").distinct(), "order_id", "left_anti")
