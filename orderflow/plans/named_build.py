"""One run of all models as named tables, each read from and written under its own name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.context import RunContext
from orderflow.operators import marts, quality
from orderflow.plans.audits import GROSS_DETAIL, GROSS_HEADER, SUM_DETAIL, SUM_HEADER
from orderflow.plans.staging import STAGED, load_step
from orderflow.sources.named import NamedTables
from orderflow.sources.raw import RawTables

# The models in the order in which a run builds them.
MODELS = [*STAGED, "int_fct_order", "fct_order_analytics", "int_sales_order", "tgt_sales", GROSS_HEADER, GROSS_DETAIL, SUM_HEADER, SUM_DETAIL]


def _of_batch(rows: DataFrame, etl_nr: int) -> DataFrame:
    return rows.where(F.col("etl_nr") == F.lit(int(etl_nr)).cast("long"))


def _once(tables: NamedTables, name: str, etl_nr: int, rows: DataFrame) -> None:
    """Append the batch's rows unless the table has some already."""
    if not tables.exists(name) or _of_batch(tables.read(name), etl_nr).isEmpty():
        tables.append(name, rows)


def build_models(landing: RawTables, tables: NamedTables, ctx: RunContext) -> None:
    """Run batch ``ctx.etl_nr``: load the staged tables, rebuild the fact and the rollup, publish
    both and audit them.

    What earlier runs built is known only by name in ``tables``, so a run can follow from any
    session.  The staged copies have the names of their sources, in a schema of their own."""
    seen = landing.upto(ctx.etl_nr).by_name()
    staged = [tables.replace(name, load_step(name, seen[name], tables.read_or_none(name)).table) for name in STAGED]
    customers, orders, items, payments = staged
    hot = marts.hot_customers(orders)
    fact = tables.replace("int_fct_order", marts.order_line_fact(orders, customers, items, payments, hot_customers=hot))
    published = tables.replace("fct_order_analytics", marts.publish_by_key(tables.read_or_none("fct_order_analytics"), fact, ["fct_order_sk"]))
    rollup = tables.replace("int_sales_order", marts.sales_rollup(orders, customers, items, payments, hot_customers=hot))
    sales = tables.append("tgt_sales", rollup)

    _once(tables, GROSS_HEADER, ctx.etl_nr, quality.gross_header(published, ctx))
    _once(tables, SUM_HEADER, ctx.etl_nr, quality.sum_header(items, sales, ctx))
    key = lambda name: _of_batch(tables.read(name), ctx.etl_nr).first()["dq_header_sk"]
    _once(tables, GROSS_DETAIL, ctx.etl_nr, quality.gross_detail(published, key(GROSS_HEADER), ctx))
    _once(tables, SUM_DETAIL, ctx.etl_nr, quality.sum_detail(items, sales, key(SUM_HEADER), ctx))


def row_counts(tables: NamedTables, column: str) -> DataFrame:
    """(model_name, ``column``): the rows now stored under each model's name."""
    out = None
    for name in MODELS:
        rows = tables.read(name).agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("model_name"), column)
        out = rows if out is None else out.union(rows)
    return out
