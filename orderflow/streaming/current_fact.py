"""The order fact kept up to date from the four change streams.

One streaming query reads all four landing tables, so its checkpoint holds the progress of
all of them together.  Each micro-batch adds its rows to the stored history, finds the orders
they affect and computes the fact of just these orders again from current versions.  Whatever
an old version contributed goes away with it, even if the new one names another order or
customer.  No row is ever too late, and a micro-batch that is repeated after a stop replaces
its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.current import affected_orders, current_of_orders
from orderflow.operators.marts import order_line_fact
from orderflow.schemas import FACT, FACT_COLUMNS, RAW_SCHEMAS
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import RUN, KeyedRuns, read_runs, write_run
from orderflow.streaming.jobs import MAX_FILES_PER_TRIGGER, change_stream, run_available


def _combined(spark: SparkSession, source: Callable[[str], str], max_files: int | None) -> DataFrame:
    """Rows of all four tables in one stream, each in the column named after its table."""
    out = None
    for name in RAW_SCHEMAS:
        rows = change_stream(spark, source(name), RAW_SCHEMAS[name], max_files)
        rows = rows.select(*[F.struct(*rows.columns).alias(n) if n == name else F.lit(None).cast(schema).alias(n)
                             for n, schema in RAW_SCHEMAS.items()])
        out = rows if out is None else out.union(rows)
    return out


def fact_table(spark: SparkSession, root: str) -> KeyedRuns:
    return KeyedRuns(spark, f"{root.rstrip('/')}/current_fact", FACT, ["order_id"])


def keep_fact_current(spark: SparkSession, source: Callable[[str], str], root: str,
                      max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Take in all change rows that have arrived and return the current fact.

    ``source(table)`` is the path of a landing table.  History, progress and the fact lie under
    ``root``; called again with it, the job goes on where it stopped."""
    fact = fact_table(spark, root)

    def advance(batch: DataFrame, batch_id: int) -> None:
        history, news = [], []
        for name, schema in RAW_SCHEMAS.items():
            path = f"{root}/history/{name}"
            news.append(write_run(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), path, batch_id))
            history.append(read_runs(spark, path, schema).where(F.col(RUN) <= batch_id).drop(RUN))
        past, new = RawTables(*history, None), RawTables(*news, None)

        def rebuild(orders: DataFrame) -> DataFrame:
            now = current_of_orders(past, orders)
            return order_line_fact(now.orders, now.customers, now.items, now.payments)

        fact.write(batch_id, affected_orders(past, new), rebuild)

    stream = _combined(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(advance), f"{root}/_checkpoints/current_fact")
    return fact.read().select(*FACT_COLUMNS)
