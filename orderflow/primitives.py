"""The building blocks of the marts and audits, each applied to whole raw tables.

Each function is one built-in Spark operation (a scan, sink, projection,
filter, join, aggregate or scalar expression) run over every row of the raw
landing tables in a folder, so each block can be checked on its own against
reference SQL.  The composed jobs live in :mod:`orderflow.jobs`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import (
    NULL_MARKER,
    concat_key,
    concat_labelled,
    datediff_days,
    datediff_minutes,
    numeric_key,
    revenue_impact,
    round_money,
    surrogate_key,
    surrogate_key_text,
    value_segment,
)
from orderflow.operators import marts
from orderflow.operators.incremental import filter_newer, high_water_mark, upsert_by_key
from orderflow.operators.joins import hot_key_join
from orderflow.schemas import staged_columns
from orderflow.sources.raw import RawTables

FIRST_LOAD_UPTO = 20241202001
CURRENT_BATCH = 20260202001
# The batch number of the reference's documented example run.
EXAMPLE_BATCH = 20250916001


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.load(spark, folder)


# ---- scans and sinks ----------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """All raw order change rows, typed."""
    return _raw(spark, folder).orders


def sink_view(spark: SparkSession, folder: str) -> DataFrame:
    """The sales rollup published as a temporary view and read back by name."""
    raw = _raw(spark, folder)
    marts.sales_rollup(raw.orders, raw.customers, raw.items, raw.payments).createOrReplaceTempView("int_sales_order")
    return spark.table("int_sales_order")


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written twice with overwrite: the second write replaces the first."""
    from orderflow.jobs import workspace

    raw, store = _raw(spark, folder), workspace(spark)
    fact = marts.order_line_fact(raw.orders, raw.customers, raw.items, raw.payments)
    store.write("int_fct_order", fact)
    return store.write("int_fct_order", fact)


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Payments appended twice to a keyless table: two copies of every row."""
    from orderflow.jobs import workspace

    store = workspace(spark)
    rows = _raw(spark, folder).payments.select(*staged_columns("raw_payment_src"))
    store.append("payments_log", rows)
    return store.append("payments_log", rows)


def upsert_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of later batches replace, by order_id, the orders of the first load."""
    raw = _raw(spark, folder)
    cols = staged_columns("raw_order_src")
    cut = F.col("etl_nr") <= FIRST_LOAD_UPTO
    return upsert_by_key(raw.orders.filter(cut).select(*cols), raw.orders.filter(~cut).select(*cols), ["order_id"])


# ---- projections and filters ----------------------------------------------------

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(*staged_columns("raw_order_item_src"))


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).orders.select(
        "order_id", F.col("created_ts").alias("order_created_ts"), F.col("updated_ts").alias("order_updated_ts"))


def project_literals(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).orders.select(
        "order_id", F.lit("FCT_ORDER_ANALYTICS").alias("target_table_nm"),
        F.lit(EXAMPLE_BATCH).cast("long").alias("etl_nr"))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Order change rows of the current batch."""
    return _raw(spark, folder).orders.filter(F.col("etl_nr") == F.lit(CURRENT_BATCH).cast("long"))


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines billed at something other than quantity times price (NULLs drop)."""
    items = _raw(spark, folder).items
    return items.filter(F.col("amount") != F.col("quantity") * F.col("unit_price")).select(
        "item_id", "quantity", "unit_price", "amount")


def predicate_range(spark: SparkSession, folder: str) -> DataFrame:
    items = _raw(spark, folder).items
    return items.select("item_id", "amount", (F.col("amount") > F.lit(Decimal("200"))).alias("above_high"),
                        F.col("amount").between(F.lit(Decimal("50")), F.lit(Decimal("200"))).alias("in_mid"))


def predicate_or(spark: SparkSession, folder: str) -> DataFrame:
    """Three-valued OR across the nullable side of an outer join."""
    raw = _raw(spark, folder)
    joined = raw.orders.select("order_id", "order_status").join(
        raw.payments.select("order_id", "payment_id", "payment_status"), "order_id", "left")
    lost = (F.col("order_status") == "CANCELLED") | (F.col("payment_status") == "FAILED")
    return joined.select("order_id", "payment_id", lost.alias("revenue_lost"))


def filter_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows strictly newer than the first load's greatest update time."""
    raw = _raw(spark, folder)
    _, mark = high_water_mark(raw.orders.filter(F.col("etl_nr") <= FIRST_LOAD_UPTO))
    return filter_newer(raw.orders, mark).select(*staged_columns("raw_order_src"))


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with the line table's row count beside it."""
    raw = _raw(spark, folder)
    total = raw.items.agg(F.count(F.lit(1)).alias("total_items"))
    return raw.orders.select("order_id", "order_status").crossJoin(F.broadcast(total))


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines sum above 1,000, as a chain of named SQL steps."""
    raw = _raw(spark, folder)
    return spark.sql("""
        WITH item_sums AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total
                           FROM {items} GROUP BY order_id),
             large AS (SELECT order_id, total FROM item_sums WHERE total > 1000)
        SELECT o.order_id, o.customer_id, l.total FROM {orders} o JOIN large l ON o.order_id = l.order_id
    """, items=raw.items, orders=raw.orders)


# ---- joins and aggregates ---------------------------------------------------------

def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return hot_key_join(raw.orders.select("order_id", "customer_id"),
                        raw.customers.select("customer_id", "customer_name", "country_code"), "customer_id")


def join_multiway(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, lines and payments inner-joined: lines multiply by payments."""
    raw = _raw(spark, folder)
    oc = hot_key_join(raw.orders.select("order_id", "customer_id"), raw.customers.select("customer_id"), "customer_id")
    return oc.join(raw.items.select("order_id", "item_id"), "order_id").join(
        raw.payments.select("order_id", "payment_id"), "order_id")


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.orders.select("order_id").join(raw.payments.select("order_id", "payment_id", "payment_status"),
                                              "order_id", "left")


def join_aggregate_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose amount differs from their order's summed line amounts."""
    raw = _raw(spark, folder)
    sums = raw.items.groupBy("order_id").agg(F.sum("amount").alias("item_sum"))
    return sums.join(raw.payments.select("order_id", "payment_id", "payment_amount"), "order_id").filter(
        F.col("payment_amount") != F.col("item_sum")).select("order_id", "payment_id", "item_sum", "payment_amount")


def agg_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.groupBy("order_id").agg(F.sum("amount").alias("item_sum"))


def agg_having(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose line sum differs from their largest line."""
    return _raw(spark, folder).items.groupBy("order_id").agg(
        F.sum("amount").alias("item_sum"), F.max("amount").alias("max_amount")).filter(
        F.col("item_sum") != F.col("max_amount"))


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Line rows of the current batch; one row even when there are none."""
    items = _raw(spark, folder).items
    return items.filter(F.col("etl_nr") == CURRENT_BATCH).agg(F.count(F.lit(1)).alias("item_rows"))


def agg_max(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).orders.agg(F.max("updated_ts").alias("max_updated_ts"))


def agg_pass_fail(spark: SparkSession, folder: str) -> DataFrame:
    """'P' when no line lacks an amount, else 'F', with the count."""
    items = _raw(spark, folder).items
    counts = items.agg(F.count_if(F.col("amount").isNull()).alias("failed_cnt"))
    return counts.select(F.when(F.col("failed_cnt") == 0, "P").otherwise("F").alias("status_cd"), "failed_cnt")


# ---- scalar functions ----------------------------------------------------------------

def datediff_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    j = raw.orders.select("order_id", "created_ts").join(raw.payments.select("order_id", "payment_id", "payment_ts"),
                                                          "order_id")
    return j.select("order_id", "payment_id", "created_ts", "payment_ts",
                    datediff_minutes("created_ts", "payment_ts").alias("minutes"))


def datediff_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).orders.select("order_id", "created_ts", "updated_ts",
                                             datediff_days("created_ts", "updated_ts").alias("days"))


def decimal_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact products and sums of money and rates, before any rounding."""
    a = F.col("amount")
    return _raw(spark, folder).items.select(
        "item_id", "amount", (a * F.lit(Decimal("0.10"))).cast("decimal(16,4)").alias("tax_exact"),
        (a * F.lit(Decimal("1.10"))).cast("decimal(16,4)").alias("gross_exact"),
        (a + a * F.lit(Decimal("0.10"))).cast("decimal(16,4)").alias("amount_plus_tax"))


def round_money_job(spark: SparkSession, folder: str) -> DataFrame:
    a = F.col("amount")
    return _raw(spark, folder).items.select(
        "item_id", round_money(a * F.lit(Decimal("0.10"))).cast("decimal(12,2)").alias("tax_amount"),
        round_money(a * F.lit(Decimal("1.10"))).cast("decimal(14,2)").alias("gross_110"),
        round_money(a * F.lit(Decimal("1.15"))).cast("decimal(14,2)").alias("gross_115"))


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    j = raw.orders.select("order_id", "order_status").join(raw.payments.select("order_id", "payment_status"),
                                                           "order_id", "left")
    return j.select("order_id", revenue_impact("order_status", "payment_status").alias("revenue_impact_status"))


def value_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select("item_id", value_segment("amount").alias("order_value_segment"))


def concat_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select("order_id", "product_code",
                                            concat_key("order_id", "product_code").alias("fct_order_sk"))


def concat_labelled_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", concat_labelled(("ORDER_ID", F.col("order_id")), ("PROD", F.col("product_code"))).alias("key_cde_txt"))


def cast_to_string(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", F.col("order_id").cast("string").alias("order_id_txt"),
        F.col("amount").cast("string").alias("amount_txt"), F.col("unit_price").cast("string").alias("price_txt"))


def coalesce_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", F.coalesce(F.col("product_code"), F.lit(NULL_MARKER)).alias("product_code"))


def md5_hex(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", F.md5(surrogate_key_text("order_id", "product_code", "etl_nr")).alias("md5_hex"))


def surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", surrogate_key_text("order_id", "product_code", "etl_nr").alias("key_text"),
        F.md5(surrogate_key_text("order_id", "product_code", "etl_nr")).alias("md5_hex"))


def numeric_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).items.select(
        "item_id", numeric_key(F.md5(surrogate_key_text("order_id", "product_code", "etl_nr"))).alias("dq_detail_sk"),
        surrogate_key("order_id", "product_code", "etl_nr").alias("same_key"))


def audit_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery run's audit clock: run date and run start time."""
    return _raw(spark, folder).batches.select("etl_nr", "controlm_o_dt", "etl_recorded_gmts")
