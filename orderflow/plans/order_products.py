"""The published table of orders and products, brought up to date delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.history import affected_by_run, order_products_by_run, run_of, versions_by_run
from orderflow.operators.marts import hot_customers
from orderflow.schemas import ORDER_PRODUCT
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import RUN, KeyedRuns

PAIR = ["order_id", "product_code"]


def published(spark: SparkSession, path: str) -> KeyedRuns:
    return KeyedRuns(spark, path, ORDER_PRODUCT, ["order_id"])


def bring_up_to(table: KeyedRuns, raw: RawTables, *runs: int) -> None:
    """Take in the deliveries up to each of ``runs`` (batch numbers) that the table does not have yet,
    all in one pass over the history.  Each run stores only the orders that its deliveries affect.
    A delivery the table already has changes nothing."""
    last = table.last_run()
    new = sorted({int(r) for r in runs if last is None or r > last})
    if not new:
        return
    history = raw.upto(new[-1])
    run = run_of(new if last is None else [last, *new])
    hot = hot_customers(history.orders)
    versions = RawTables(*[table.keep(versions_by_run(rows, name, run), name) for name, rows in history.by_name().items()], raw.batches)
    table.write_all(new, affected_by_run(versions, last, hot), lambda keys: order_products_by_run(versions, keys, hot))


def _replaced(table: KeyedRuns, rows: DataFrame) -> DataFrame:
    """Every stored row twice: as new in its own run, and as old (``new`` is false) in the next run
    that affected its order, if there is one.  The result stays partitioned by order."""
    steps = table.affected().groupBy("order_id").agg(F.collect_set(RUN).alias("_runs"))
    later = F.array_min(F.filter("_runs", lambda r: r > F.col(RUN)))
    sides = F.array(F.struct(F.col(RUN).alias("_at"), F.lit(True).alias("new")), F.struct(later.alias("_at"), F.lit(False).alias("new")))
    found = rows.join(steps, "order_id").select(*[c for c in rows.columns if c != RUN], F.inline(sides))
    return found.where("_at is not null").withColumnRenamed("_at", RUN)


def changes(table: KeyedRuns) -> DataFrame:
    """What each run changed: rows that are new, differ or are gone, with the run as ``etl_nr``."""
    values = F.struct(*[c for c in ORDER_PRODUCT.fieldNames() if c not in PAIR])
    both = _replaced(table, table.versions()).groupBy(*PAIR, RUN).agg(
        F.max(F.when(F.col("new"), values)).alias("new"), F.max(F.when(~F.col("new"), values)).alias("old"))
    kind = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        F.col(RUN).alias("etl_nr"), *PAIR, kind.alias("change_type"), "new.*")


def restatement(table: KeyedRuns) -> DataFrame:
    """Realized revenue per order month as it stood after each run, and how much the run changed
    it.  A month is listed from the first run in which it has a realized row."""
    realized = table.versions().where("revenue_impact_status = 'REVENUE_REALIZED'").select(
        "order_id", RUN, F.trunc("order_date", "month").alias("order_month"), "line_amount")
    moved = _replaced(table, realized).groupBy(RUN, "order_month").agg(
        F.sum(F.when(F.col("new"), F.col("line_amount")).otherwise(-F.col("line_amount"))).cast("decimal(32,2)").alias("change"),
        F.bool_or("new").alias("present"))
    # Months and runs are few: this table has one row for each pair of them.
    first = moved.where("present").groupBy("order_month").agg(F.min(RUN).alias("first"))
    grid = first.join(table.completed(), F.col(RUN) >= F.col("first")).select(F.col("order_month").alias("month"), F.col(RUN).alias("at"))
    change = F.coalesce("change", F.lit(0)).cast("decimal(32,2)")
    filled = grid.join(moved, F.col("month").eqNullSafe(F.col("order_month")) & (F.col("at") == F.col(RUN)), "left")
    upto = Window.partitionBy("month").orderBy("at")
    return filled.select(F.col("at").alias("etl_nr"), F.col("month").alias("order_month"),
                         F.sum(change).over(upto).cast("decimal(32,2)").alias("realized_amount"), change.alias("change_amount"))
