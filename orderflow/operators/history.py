"""Current versions after each of many runs, found in one pass over the raw history.

A version stays current from the run that took it in until the run that took in a greater one.
Whatever held after any run is found by comparing run numbers, so the history is not read
again for every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.current import current_rank, with_products
from orderflow.operators.joins import hot_key_join
from orderflow.schemas import RAW_KEYS
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import RUN

#: The columns of each table that the orders' products depend on, besides its key.
VALUES = {
    "raw_customer_src": ["country_code"],
    "raw_order_src": ["customer_id", "order_date", "order_status"],
    "raw_order_item_src": ["order_id", "product_code", "quantity", "amount"],
    "raw_payment_src": ["order_id", "payment_ts", "payment_status"],
}


def run_of(runs: list[int]) -> Column:
    """The first of ``runs`` (ascending batch numbers) that takes in a row's delivery."""
    numbers = [F.lit(int(r)).cast("long") for r in runs]
    return F.coalesce(*[F.when(F.col("etl_nr") <= n, n) for n in numbers])


def versions_by_run(rows: DataFrame, raw_name: str, run: Column) -> DataFrame:
    """Each version that was current after some run: the key, its values as ``now``, those of the
    version before as ``was``, and the runs ``since`` and ``until`` which it held (null: still).
    Versions whose values are equal count as one."""
    key, by_run = RAW_KEYS[raw_name], Window.partitionBy(RAW_KEYS[raw_name]).orderBy("since")
    taken = rows.where(F.col(key).isNotNull()).select(key, run.alias("since"), F.struct(*current_rank(raw_name)).alias("row"))
    # Rows of one run are peers: each sees the greatest row up to the run's end, and one of them is enough.
    best = taken.select(key, "since", F.max("row").over(by_run).alias("row"), F.lead("since").over(by_run).alias("next")).where(
        "next is null or next > since")
    now = best.select(key, "since", F.struct(*[F.col(f"row.{c}").alias(c) for c in VALUES[raw_name]]).alias("now"))
    changed = now.withColumn("was", F.lag("now").over(by_run)).where(~F.col("now").eqNullSafe(F.col("was")))
    return changed.withColumn("until", F.lead("since").over(by_run))


def _held(run: str) -> Column:
    return (F.col("since") <= F.col(run)) & (F.col("until").isNull() | (F.col("until") > F.col(run)))


def affected_by_run(versions: RawTables, after: int | None, hot_customers: list) -> DataFrame:
    """(order_id, run) for every order and later run that changed it, its lines, payments or customer."""
    orders = versions.orders.select("order_id", "now.customer_id", "since", "until")
    named = [orders.select("order_id", "since")]
    # A line or payment that moves affects the order that it leaves too.
    named += [rows.select(f"{side}.order_id", "since") for rows in (versions.items, versions.payments) for side in ("now", "was")]
    buyers = versions.customers.select("customer_id", F.col("since").alias(RUN))
    named.append(hot_key_join(orders, buyers, "customer_id", hot=hot_customers).where(_held(RUN)).select("order_id", RUN))
    found = reduce(DataFrame.union, named).toDF("order_id", RUN).where("order_id is not null")
    return (found if after is None else found.where(F.col(RUN) > int(after))).distinct()


def order_products_by_run(versions: RawTables, keys: DataFrame, hot_customers: list) -> DataFrame:
    """The rows of :func:`~orderflow.operators.current.order_products` for each order and run in ``keys``, as they stood after the run."""
    def add(owner: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
        theirs = rows.withColumnRenamed("order_id", "_order")
        return owner.join(theirs, (F.col("order_id") == F.col("_order")) & _held(RUN), how).drop("_order", "since", "until")

    held = ["since", "until"]
    orders = add(keys, versions.orders.select("order_id", "now.*", *held))
    customers = versions.customers.select("customer_id", "now.*", *held)
    known = hot_key_join(orders, customers, "customer_id", hot=hot_customers).where(_held(RUN)).drop(*held)
    return with_products(known, versions.items.select("now.*", *held), versions.payments.select("payment_id", "now.*", *held), add)
