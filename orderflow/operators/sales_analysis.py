"""Where the published sales total comes from, and which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.joins import hot_key_join

MONEY = "decimal(32,2)"


def sales_total_bridge(current_items: DataFrame, orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                       published: DataFrame) -> DataFrame:
    """The billed amount, and what each step of the sales build adds to it until it is the total
    of the published table: old lines, unknown orders, versions, unpaid orders, further payments
    and earlier runs.

    The joins that multiply a line are counted per order instead of being carried out."""
    people = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("people"))
    versions = hot_key_join(orders.select("order_id", "customer_id"), people, "customer_id").groupBy("order_id").agg(F.sum("people").alias("versions"))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("paid"))
    per_order = items.groupBy("order_id").agg(F.sum("amount").alias("amount")).join(versions, "order_id", "left").join(paid, "order_id", "left")
    amount, times = F.col("amount"), lambda *counts: [F.col(c).cast("decimal(10,0)") for c in counts]
    (versions_n, paid_n), known, has_paid = times("versions", "paid"), F.col("versions").isNotNull(), F.col("paid").isNotNull()
    steps = {
        "STAGED_LINES": amount, "KNOWN_ORDERS": F.when(known, amount), "ORDER_VERSIONS": amount * versions_n,
        "PAID_ORDERS": F.when(has_paid, amount * versions_n), "PAYMENT_ROWS": amount * versions_n * paid_n,
    }
    sums = per_order.agg(*[F.sum(v).cast(MONEY).alias(k) for k, v in steps.items()])
    sums = current_items.agg(F.sum("amount").cast(MONEY).alias("CURRENT_LINES")).crossJoin(sums).crossJoin(
        published.agg(F.sum("total_amount").cast(MONEY).alias("EARLIER_RUNS")))
    names = ["CURRENT_LINES", *steps, "EARLIER_RUNS"]
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY)
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(c).alias("step_name"), total(c).alias("total_amount"),
                     (total(c) - total(names[i - 1] if i else c)).cast(MONEY).alias("change_amount")) for i, c in enumerate(names)]
    return sums.select(F.inline(F.array(*rows)))


def bought_together(products: DataFrame, best: int = 10) -> DataFrame:
    """For every product the ``best`` products that most orders hold beside it.

    ``products`` has one row per order and product, so quantities and repeated lines do not
    matter.  Each pair of an order is counted once, in one direction, and then read in both."""
    rows = products.where("product_code IS NOT NULL").select("order_id", "product_code")
    pairs = rows.join(rows.withColumnRenamed("product_code", "partner_code"), "order_id").where("product_code < partner_code").groupBy(
        "product_code", "partner_code").agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.union(pairs.select("partner_code", "product_code", "orders_together"))
    first = Window.partitionBy("product_code").orderBy(F.desc("orders_together"), "partner_code")
    ranked = both.withColumn("partner_rank", F.row_number().over(first)).where(F.col("partner_rank") <= best)
    single = rows.groupBy("product_code").agg(F.count(F.lit(1)).alias("orders"))
    orders = rows.agg(F.count_distinct("order_id").alias("all_orders"))
    partner = single.select(F.col("product_code").alias("partner_code"), F.col("orders").alias("partner_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return ranked.join(single, "product_code").join(partner, "partner_code").crossJoin(F.broadcast(orders)).select(
        "product_code", "partner_rank", "partner_code", "orders_together", confidence.alias("confidence"),
        (confidence / (F.col("partner_orders") / F.col("all_orders"))).alias("lift"))
