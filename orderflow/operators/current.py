"""Current versions of customers, orders, lines and payments, and which orders a delivery affects.

The raw tables hold every version of a row, in any order and with repeats.  A row's current
version is the one with the greatest update time, then the latest delivery, then the greatest
remaining values, so it depends neither on arrival order nor on repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import revenue_impact
from orderflow.operators.incremental import latest_per_key
from orderflow.operators.joins import hot_key_join
from orderflow.schemas import ORDER_PRODUCT, RAW_KEYS, RAW_SCHEMAS
from orderflow.sources.raw import RawTables

# Values that break ties after updated_ts and etl_nr, where table order is not meant.
_TIES = {
    "raw_order_src": ["order_status", "channel", "customer_id", "order_date", "created_ts"],
    "raw_payment_src": ["payment_status", "payment_mode", "payment_amount", "payment_ts", "order_id"],
}


def current_rank(raw_name: str) -> list[str]:
    """The columns, most important first, whose greatest values make a row current."""
    first = ["updated_ts", "etl_nr"]
    rest = [c for c in RAW_SCHEMAS[raw_name].fieldNames() if c not in (*first, RAW_KEYS[raw_name])]
    return first + _TIES.get(raw_name, rest)


def current_rows(rows: DataFrame, raw_name: str) -> DataFrame:
    return latest_per_key(rows, RAW_KEYS[raw_name], current_rank(raw_name))


def current_versions(raw: RawTables) -> RawTables:
    """The current version of every customer, order, line and payment."""
    return RawTables(*[current_rows(df, name) for name, df in raw.by_name().items()], raw.batches)


def affected_orders(history: RawTables, news: RawTables) -> DataFrame:
    """Ids of all orders whose lines, payments, customer or own values ``news`` may change.

    ``history`` holds the rows of ``news`` too.  A line or payment that moves to another order
    affects every order that any of its versions names."""
    def named(rows: DataFrame, new: DataFrame, key: str) -> DataFrame:
        return rows.join(new.select(key).distinct(), key, "left_semi").select("order_id")

    return (news.orders.select("order_id")
            .union(named(history.items, news.items, "item_id"))
            .union(named(history.payments, news.payments, "payment_id"))
            .union(named(history.orders, news.customers, "customer_id"))).distinct()


def current_of_orders(history: RawTables, orders: DataFrame) -> RawTables:
    """Current versions of the given orders (a DataFrame of ``order_id``) and of all that belongs
    to them.  Only rows of lines and payments that were ever in one of them are compared."""
    def owned(rows: DataFrame, name: str) -> DataFrame:
        key = RAW_KEYS[name]
        keys = rows.join(orders, "order_id", "left_semi").select(key).distinct()
        return current_rows(rows.join(keys, key, "left_semi"), name).join(orders, "order_id", "left_semi")

    found = current_rows(history.orders.join(orders, "order_id", "left_semi"), "raw_order_src")
    buyers = history.customers.join(found.select("customer_id").distinct(), "customer_id", "left_semi")
    return replace(history, orders=found, customers=current_rows(buyers, "raw_customer_src"),
                   items=owned(history.items, "raw_order_item_src"), payments=owned(history.payments, "raw_payment_src"))


def order_products(current: RawTables) -> DataFrame:
    """One row per order and product of current versions, for orders with a known customer.

    Lines of a product add up; an order's payment status is that of its latest payment, so
    neither versions nor payments multiply anything."""
    orders = current.orders.select("order_id", "customer_id", "order_date", "order_status")
    known = hot_key_join(orders, current.customers.select("customer_id", "country_code"), "customer_id")
    return with_products(known, current.items, current.payments, lambda owner, rows, how: owner.join(rows, "order_id", how)).select(
        *ORDER_PRODUCT.fieldNames())


def with_products(known: DataFrame, items: DataFrame, payments: DataFrame,
                  add: Callable[[DataFrame, DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of :func:`order_products` for orders ``known`` with their customer's country.  ``add``
    joins what belongs to an order.  All steps are partitioned by order, so each table is shuffled once."""
    paid = add(known, payments, "left").groupBy(*known.columns).agg(
        F.max(F.struct("payment_ts", "payment_id", "payment_status")).alias("last")).select(*known.columns, "last.payment_status")
    lines = add(paid, items, "inner").groupBy(*paid.columns, "product_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(22,2)").alias("line_amount"))
    return lines.withColumn("revenue_impact_status", revenue_impact("order_status", "payment_status"))


def _billed(current: RawTables) -> DataFrame:
    return current.items.groupBy("order_id").agg(F.sum("amount").cast("decimal(22,2)").alias("billed"))


def order_settlement(current: RawTables) -> DataFrame:
    """Billed against paid for every order id found among orders, lines or payments.

    Each side is summed to one row per order before they meet, so lines and payments never
    multiply each other.  Cancelled orders are billed nothing, and only completed payments count."""
    paid = current.payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == "COMPLETED", F.col("payment_amount"))).cast("decimal(22,2)").alias("paid"))
    sides = current.orders.select("order_id", "order_status").join(_billed(current), "order_id", "full").join(paid, "order_id", "full")
    nothing = F.lit(0).cast("decimal(22,2)")
    billed = F.when(F.col("order_status") == "CANCELLED", nothing).otherwise(F.coalesce("billed", nothing))
    balance = F.col("billed_amount") - F.col("paid_amount")
    return sides.select("order_id", "order_status", billed.alias("billed_amount"), F.coalesce("paid", nothing).alias("paid_amount")).select(
        "*", balance.cast("decimal(23,2)").alias("balance"),
        F.when(balance == 0, "SETTLED").when(balance > 0, "UNDERPAID").otherwise("OVERPAID").alias("settlement_status"))
