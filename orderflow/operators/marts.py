"""The order-line fact, the per-order sales rollup, and their publication.

The fact joins orders to customers, lines and payments and derives timing,
tax, gross, value segment, revenue impact and the order-product key.  Its
grain is line x payment, so an order paid twice has two rows per line.

Join order: orders meet customers first (the only join on ``customer_id``,
split for hot customers), then lines and payments, which share the
``order_id`` partitioning so one exchange per side serves both joins.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import (
    concat_key,
    datediff_days,
    datediff_minutes,
    rate,
    revenue_impact,
    round_money,
    value_segment,
)
from orderflow.operators.incremental import upsert_by_key
from orderflow.operators.joins import hot_key_join, hot_keys
from orderflow.schemas import FACT_COLUMNS, SALES_COLUMNS

TAX_RATE = "0.10"
GROSS_RATE = "1.10"
# Planted fault kept for parity: US gross at 115% makes the gross audit fail.
US_GROSS_OVERRIDE = {"US": "1.15"}


def tax_amount(amount: str | Column, tax_rate: str = TAX_RATE) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return round_money(a * rate(tax_rate)).cast("decimal(12,2)")


def gross_amount(amount: str | Column, country: str | Column,
                 overrides: dict[str, str] | None = None, gross_rate: str = GROSS_RATE) -> Column:
    """Amount times the gross rate, rounded to cents; ``overrides`` maps an
    exact country code to its own rate (case and blanks matter)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    c = F.col(country) if isinstance(country, str) else country
    out: Column | None = None
    for code, r in (overrides or {}).items():
        branch = round_money(a * F.lit(Decimal(r)))
        out = F.when(c == code, branch) if out is None else out.when(c == code, branch)
    plain = round_money(a * rate(gross_rate))
    return (plain if out is None else out.otherwise(plain)).cast("decimal(14,2)")


def _orders_with_customers(orders: DataFrame, customers: DataFrame, order_cols: list[str],
                           hot_customers: list | None = None) -> DataFrame:
    o = orders.select("customer_id", *order_cols)
    c = customers.select("customer_id", "customer_name", "country_code")
    return hot_key_join(o, c, "customer_id", "inner", hot=hot_customers)


def order_timing(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row with each payment row of its order (or once with NULL
    payment columns): minute and day boundaries crossed."""
    o = orders.select("order_id", "created_ts", "updated_ts")
    p = payments.select("order_id", "payment_id", "payment_ts")
    return o.join(p, "order_id", "left").select(
        "order_id", "payment_id", "created_ts", "payment_ts", "updated_ts",
        datediff_minutes("created_ts", "payment_ts").alias("pay_latency_minutes"),
        datediff_days("created_ts", "updated_ts").alias("processing_days"),
    )


def tax_and_gross(items: DataFrame, orders: DataFrame, customers: DataFrame,
                  overrides: dict[str, str] | None = None, hot_customers: list | None = None) -> DataFrame:
    """Per line: tax, plain 110% gross, and gross with country overrides."""
    overrides = US_GROSS_OVERRIDE if overrides is None else overrides
    oc = _orders_with_customers(orders, customers, ["order_id"], hot_customers)
    i = items.select("item_id", "order_id", "amount")
    return i.join(oc, "order_id").select(
        "item_id", "order_id", "country_code", "amount",
        tax_amount("amount").alias("tax_amount"),
        gross_amount("amount", "country_code", {}).alias("gross_plain"),
        gross_amount("amount", "country_code", overrides).alias("gross_amount"),
    )


def order_line_fact(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                    overrides: dict[str, str] | None = None, with_key: bool = True,
                    hot_customers: list | None = None) -> DataFrame:
    """The enriched order-line fact (22 columns, or 21 without the key).

    ``overrides`` defaults to the US 115% gross; pass ``{}`` for 110% gross
    everywhere, as the independent recomputation does.  ``hot_customers``
    skips hot-key detection when the caller already has the list.
    """
    overrides = US_GROSS_OVERRIDE if overrides is None else overrides
    oc = _orders_with_customers(
        orders.withColumnRenamed("created_ts", "order_created_ts").withColumnRenamed("updated_ts", "order_updated_ts"),
        customers,
        ["order_id", "order_date", "order_created_ts", "order_updated_ts", "order_status", "channel"],
        hot_customers,
    )
    i = items.select("order_id", "product_code", "quantity", "unit_price", F.col("amount").alias("line_item_amount"))
    p = payments.select("order_id", "payment_ts", "payment_mode", "payment_status")
    joined = oc.join(i, "order_id").join(p, "order_id", "left")
    cols = {
        "order_id": F.col("order_id"),
        "customer_id": F.col("customer_id"),
        "customer_name": F.col("customer_name"),
        "country_code": F.col("country_code"),
        "order_date": F.col("order_date"),
        "order_created_ts": F.col("order_created_ts"),
        "payment_ts": F.col("payment_ts"),
        "pay_latency_minutes": datediff_minutes("order_created_ts", "payment_ts"),
        "processing_days": datediff_days("order_created_ts", "order_updated_ts"),
        "product_code": F.col("product_code"),
        "quantity": F.col("quantity"),
        "unit_price": F.col("unit_price"),
        "line_item_amount": F.col("line_item_amount"),
        "tax_amount": tax_amount("line_item_amount"),
        "gross_amount": gross_amount("line_item_amount", "country_code", overrides),
        "order_status": F.col("order_status"),
        "channel": F.col("channel"),
        "payment_mode": F.col("payment_mode"),
        "payment_status": F.col("payment_status"),
        "order_value_segment": value_segment("line_item_amount"),
        "revenue_impact_status": revenue_impact("order_status", "payment_status"),
        "fct_order_sk": concat_key("order_id", "product_code"),
    }
    names = FACT_COLUMNS if with_key else [c for c in FACT_COLUMNS if c != "fct_order_sk"]
    return joined.select(*[cols[n].alias(n) for n in names])


def sales_rollup(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                 dedupe_payments: bool = False, hot_customers: list | None = None) -> DataFrame:
    """Quantity and amount per order, customer and payment status, summed over
    the four-way inner join (payments joined before summing).

    The join multiplies each line by the order's matching order, customer and
    payment rows, so each side is first reduced to one row per join group with
    its multiplicity and the sums are scaled by the product of
    multiplicities.  That equals summing the fanned-out join, null handling
    included, while shuffling one row per order and side instead of
    lines x payments.  ``dedupe_payments`` counts each (order, status) pair
    once.
    """
    o = orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("_n_o"))
    c = customers.groupBy("customer_id", "customer_name", "country_code").agg(F.count(F.lit(1)).alias("_n_c"))
    i = items.groupBy("order_id").agg(F.sum("quantity").alias("_q"), F.sum("amount").alias("_a"))
    p = payments.groupBy("order_id", "payment_status").agg(F.count(F.lit(1)).alias("_n_p"))
    if dedupe_payments:
        p = p.withColumn("_n_p", F.lit(1).cast("long"))
    oc = hot_key_join(o, c, "customer_id", "inner", hot=hot_customers)
    joined = oc.join(i, "order_id").join(p, "order_id")
    mult = F.col("_n_o") * F.col("_n_c") * F.col("_n_p")
    return joined.select(
        "order_id", "customer_id", "customer_name", "country_code",
        (F.col("_q") * mult).cast("long").alias("total_qty"),
        (F.col("_a") * mult.cast("decimal(20,0)")).cast("decimal(22,2)").alias("total_amount"),
        "payment_status",
    ).select(*SALES_COLUMNS)


def hot_customers(orders: DataFrame) -> list:
    """Customers holding a large share of the orders (bounded list), to share
    between the joins of one run."""
    return hot_keys(orders, "customer_id")


def publish_by_key(existing: DataFrame | None, rebuild: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert a rebuild into a published table on ``keys``: stored rows whose
    key occurs in the rebuild are replaced by all rebuild rows; rows gone from
    the source stay; NULL keys match nothing."""
    if existing is None:
        return rebuild
    return upsert_by_key(existing, rebuild, keys)


def kept_by_key(existing: DataFrame, rebuild: DataFrame, keys: list[str],
                save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored rows an upsert of ``rebuild`` keeps: those whose key is
    NULL or absent from the rebuild.  The published table after the upsert
    is these rows plus the rebuild itself.

    Only keys are shuffled to find the absent ones.  ``save`` stores those, so
    that Spark knows their size and sends them to the stored rows if they are few."""
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    rebuilt = rebuild.select(*keys).where(keyed).distinct()
    absent = save(existing.select(*keys).where(keyed).distinct().join(rebuilt, keys, "left_anti"))
    return existing.join(absent, keys, "left_semi").select(*existing.columns).unionByName(existing.where(~keyed))
