"""The customer history, master records, account statements and cohorts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.running import running_totals
from orderflow.schemas import RAW_CUSTOMER
from orderflow.sources.raw import RawTables

DETAILS = ["customer_name", "email_id", "country_code", "customer_status"]


def customer_history(customers: DataFrame) -> DataFrame:
    """Which name, email, country and status each customer had from when to when.

    Of the rows with one update time, the latest delivery counts.  A version that changes none
    of the four values extends the period before it; a value that returns starts a new one.
    Rows without an update time belong to no period."""
    rest = [c for c in RAW_CUSTOMER.fieldNames() if c not in ("customer_id", "updated_ts", "etl_nr")]
    versions = customers.where("updated_ts IS NOT NULL").groupBy("customer_id", "updated_ts").agg(
        F.max(F.struct("etl_nr", *rest)).alias("row")).select("customer_id", "updated_ts", F.struct(*[f"row.{c}" for c in DETAILS]).alias("now"))
    order = Window.partitionBy("customer_id").orderBy("updated_ts")
    # The first version has nothing before it, which equals no struct.
    periods = versions.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return periods.select("customer_id", "now.*", F.col("updated_ts").alias("valid_from"),
                          F.lead("updated_ts").over(order).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def _filled(value: Column) -> Column:
    """Neither null nor only white space of any kind."""
    return F.coalesce(F.regexp_replace(value, r"(?U)\s+", "") != "", F.lit(False))


def master_ids(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """(customer_id, master_id) of every customer; ids outside all clusters are their own master."""
    return customers.select("customer_id").distinct().join(clusters.select("customer_id", "cluster_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("master_id"))


def customer_master(raw: RawTables, masters: DataFrame, current_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One record per master: its latest known details, each on its own, its orders and revenue.

    ``products`` is the table of orders and products.  Orders and revenue are summed per
    customer id before they meet the masters."""
    newest = lambda c: F.max(F.when(_filled(F.col(c)), F.struct("updated_ts", "etl_nr", "customer_id", F.col(c).alias("value")))).alias(c)
    people = raw.customers.join(masters, "customer_id").groupBy("master_id").agg(
        F.count_distinct("customer_id").alias("customer_ids"), *[newest(c) for c in DETAILS])
    orders = current_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    revenue = products.where("revenue_impact_status = 'REVENUE_REALIZED'").groupBy("customer_id").agg(F.sum("line_amount").alias("amount"))
    sales = masters.join(orders, "customer_id", "left").join(revenue, "customer_id", "left").groupBy("master_id").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(32,2)").alias("realized_amount"))
    return people.join(sales, "master_id").select(
        "master_id", "customer_ids", *[F.col(f"{c}.value").alias(c) for c in DETAILS], "orders", "realized_amount")


def account_ledger(current: RawTables, settled: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every customer's charges and payments in order of time, with the balance after each.

    ``settled`` is the settlement of the same current versions, which says what an order is
    billed.  Amounts that are null or zero make no entry."""
    orders = current.orders.select("order_id", "customer_id", "created_ts")
    charges = orders.join(settled.select("order_id", "billed_amount"), "order_id").select(
        "customer_id", F.lit("CHARGE").alias("entry_type"), F.col("created_ts").alias("entry_ts"), "order_id",
        F.lit(None).cast("long").alias("payment_id"), F.col("billed_amount").cast("decimal(22,2)").alias("amount"))
    paid = current.payments.where("payment_status = 'COMPLETED'").join(orders, "order_id").select(
        "customer_id", F.lit("PAYMENT"), "payment_ts", "order_id", "payment_id", (-F.col("payment_amount")).cast("decimal(22,2)"))
    entries = charges.union(paid).where("amount != 0")
    return running_totals(entries, "customer_id", ["entry_ts", "entry_type", "order_id", "payment_id"], "amount", "entry_no", "balance", save).select(
        "customer_id", "entry_no", "entry_type", "entry_ts", "order_id", "payment_id", "amount", F.col("balance").cast("decimal(32,2)"))


def cohort_retention(products: DataFrame) -> DataFrame:
    """How many of the customers first seen in a month buy again so many months later."""
    bought = products.where("revenue_impact_status = 'REVENUE_REALIZED' AND order_date IS NOT NULL").groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("line_amount").alias("amount"))
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    active = bought.join(first, "customer_id").groupBy("cohort_month", (months("month") - months("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(32,2)").alias("realized_amount"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "realized_amount")
