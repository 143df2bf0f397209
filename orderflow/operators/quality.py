"""Data-quality audits: batch-stamped pass/fail headers and failure records.

Two general checks share one header builder and one detail builder:

* a **row rule** over one table (the gross-amount integrity check: a fact row
  fails when its amount plus tax, rounded to cents, is not its gross), and
* an **aggregate comparison** between a source and a target (the sum check:
  an order's staged line amounts against the published sales total).

A failed check is data: it produces rows and stops nothing.  NULLs on either
side of a comparison never fail, as with SQL ``<>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.context import RunContext
from orderflow.functions.expressions import concat_labelled, decimal_text, round_money, surrogate_key
from orderflow.schemas import AUDIT_DETAIL_COLUMNS, AUDIT_HEADER_COLUMNS


@dataclass(frozen=True)
class AuditRule:
    """Labels one audit writes on its header rows.  ``keyed_by_type`` adds the
    check type to the header key, for rules that share a target table with
    another rule."""

    target_table_nm: str
    source_table_nm: str
    dq_type_dc: str
    keyed_by_type: bool = False


GROSS_RULE = AuditRule("FCT_ORDER_ANALYTICS", "FCT_ORDER_ANALYTICS", "GROSS_AMOUNT_INTEGRITY_CHECK")
SUM_RULE = AuditRule("TGT_SALES", "STG_ORDER_ITEM", "SOURCE_TARGET_SUM_CHECK")


def header_key(ctx: RunContext, rule: AuditRule) -> Column:
    """60-bit key of (batch, audited table[, check type])."""
    parts = [ctx.etl_nr_col(), F.lit(rule.target_table_nm)]
    if rule.keyed_by_type:
        parts.append(F.lit(rule.dq_type_dc))
    return surrogate_key(*parts)


def build_header(counts: DataFrame, rule: AuditRule, ctx: RunContext) -> DataFrame:
    """One header row from a one-row frame of ``failed_cnt`` and ``total_cnt``."""
    return counts.select(
        header_key(ctx, rule).alias("dq_header_sk"),
        F.lit(rule.target_table_nm).alias("target_table_nm"),
        F.lit(rule.dq_type_dc).alias("dq_type_dc"),
        ctx.date_col().alias("controlm_o_dt"),
        F.when(F.col("failed_cnt") == 0, F.lit("P")).otherwise(F.lit("F")).alias("status_cd"),
        F.col("failed_cnt").cast("long").alias("failed_cnt"),
        F.col("total_cnt").cast("long").alias("total_cnt"),
        ctx.etl_nr_col().alias("etl_nr"),
        ctx.ts_col().alias("etl_recorded_gmts"),
        F.lit(rule.source_table_nm).alias("source_table_nm"),
    ).select(*AUDIT_HEADER_COLUMNS)


def build_detail(failures: DataFrame, header_sk: int, ctx: RunContext, *, key_parts: list[Column],
                 record_id: Column, src_value: Column, src_code: str, key_text: Column,
                 tgt_value: Column, tgt_code: str) -> DataFrame:
    """Failure records linked to a stored header key."""
    return failures.select(
        surrogate_key(*key_parts).alias("dq_detail_sk"),
        F.lit(int(header_sk)).cast("long").alias("dq_header_sk"),
        ctx.date_col().alias("controlm_o_dt"),
        record_id.cast("string").alias("record_id"),
        ctx.etl_nr_col().alias("etl_nr"),
        ctx.ts_col().alias("etl_recorded_gmts"),
        src_value.alias("src_failed_value_txt"),
        F.lit(src_code).alias("src_failed_cde_txt"),
        key_text.alias("key_cde_txt"),
        tgt_value.alias("tgt_failed_value_txt"),
        F.lit(tgt_code).alias("tgt_failed_cde_txt"),
    ).select(*AUDIT_DETAIL_COLUMNS)


# ---- gross-amount integrity (row rule) -------------------------------------

def gross_mismatch(fact: DataFrame) -> Column:
    """True when rounded amount plus tax differs from gross; NULL never fails."""
    expected = round_money(F.col("line_item_amount") + F.col("tax_amount"))
    return F.coalesce(expected != F.col("gross_amount"), F.lit(False))


def gross_counts(fact: DataFrame) -> DataFrame:
    """Failing and total rows in a single pass (one row, also when empty)."""
    return fact.agg(F.count_if(gross_mismatch(fact)).alias("failed_cnt"), F.count(F.lit(1)).alias("total_cnt"))


def gross_header(fact: DataFrame, ctx: RunContext) -> DataFrame:
    return build_header(gross_counts(fact), GROSS_RULE, ctx)


def gross_slice(fact: DataFrame) -> DataFrame:
    """Did the fact pass, and how many rows failed?  No stored state."""
    return gross_counts(fact).select(
        F.when(F.col("failed_cnt") == 0, F.lit("P")).otherwise(F.lit("F")).alias("status_cd"),
        F.col("failed_cnt").cast("long").alias("failed_cnt"),
        F.col("total_cnt").cast("long").alias("total_cnt"),
    )


RECORD_ID_FACT_KEY = "fact_key"
RECORD_ID_ORDER_PRODUCT = "order_product"


def gross_detail(fact: DataFrame, header_sk: int, ctx: RunContext, record_id: str = RECORD_ID_FACT_KEY) -> DataFrame:
    """One record per failing fact row.  ``record_id`` is the fact key, or
    ``order_product`` for ``<order_id>-<product_code>``."""
    if record_id == RECORD_ID_FACT_KEY:
        rid = F.col("fct_order_sk")
    elif record_id == RECORD_ID_ORDER_PRODUCT:
        rid = F.concat(F.col("order_id").cast("string"), F.lit("-"), F.col("product_code"))
    else:
        raise ValueError(f"unknown record_id form {record_id!r}")
    return build_detail(
        fact.filter(gross_mismatch(fact)),
        header_sk,
        ctx,
        key_parts=[F.col("order_id"), F.col("product_code"), ctx.etl_nr_col()],
        record_id=rid,
        src_value=decimal_text("gross_amount"),
        src_code="GROSS_AMOUNT",
        key_text=concat_labelled(("ORDER_ID", F.col("order_id")), ("PROD", F.col("product_code"))),
        tgt_value=decimal_text(F.col("line_item_amount") + F.col("tax_amount")),
        tgt_code="EXPECTED_GROSS_AMOUNT",
    )


# ---- source-to-target sum (aggregate comparison) ---------------------------

def _item_sums(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("amount").alias("item_sum"))


def sum_failed_orders(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders failing the header's comparison: the line amounts summed over
    the join of lines to sales rows (each line once per matching sales row)
    against the largest published total.

    Summing over that join equals the per-order line sum times the order's
    sales row count, so both sides are reduced per order before the join.
    """
    s = _item_sums(items)
    t = sales.groupBy("order_id").agg(F.count(F.lit(1)).alias("sales_rows"), F.max("total_amount").alias("max_total"))
    joined = s.join(t, "order_id")
    joined_sum = F.col("item_sum") * F.col("sales_rows").cast("decimal(20,0)")
    return joined.filter(joined_sum != F.col("max_total")).select("order_id")


def sum_detail_failures(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Published sales rows whose total differs from the order's line sum."""
    return _item_sums(items).join(sales, "order_id").filter(F.col("item_sum") != F.col("total_amount"))


def sum_header(items: DataFrame, sales: DataFrame, ctx: RunContext, preaggregated: bool = False) -> DataFrame:
    """Header of the sum check.  By default it counts orders failing the
    join-then-sum comparison; ``preaggregated`` counts the orders the detail
    check reports instead, so repeated sales rows do not inflate sums."""
    if preaggregated:
        failed = sum_detail_failures(items, sales).select("order_id").distinct()
    else:
        failed = sum_failed_orders(items, sales)
    counts = failed.agg(F.count(F.lit(1)).alias("failed_cnt")).crossJoin(
        sales.agg(F.count(F.lit(1)).alias("total_cnt"))
    )
    return build_header(counts, SUM_RULE, ctx)


def sum_detail(items: DataFrame, sales: DataFrame, header_sk: int, ctx: RunContext) -> DataFrame:
    return build_detail(
        sum_detail_failures(items, sales),
        header_sk,
        ctx,
        key_parts=[F.col("order_id"), ctx.etl_nr_col()],
        record_id=F.col("order_id"),
        src_value=decimal_text("item_sum"),
        src_code="TOTAL_AMOUNT",
        key_text=concat_labelled(("ORDER_ID", F.col("order_id"))),
        tgt_value=decimal_text("total_amount"),
        tgt_code="TOTAL_AMOUNT",
    )
