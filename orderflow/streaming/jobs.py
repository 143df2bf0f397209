"""Streaming jobs over the raw change tables.

Every job reads a folder (or file) of raw change rows as a file stream with
the declared schema, so rows may arrive in any order and grouping, and
writes its result through an exactly-once micro-batch sink.  Progress lives
in the checkpoint folder, so a restarted query resumes from the last
committed offsets.  ``run_available`` processes whatever has arrived and
stops (``availableNow``), which is how scheduled runs consume a landing zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderflow.operators.incremental import filter_newer, high_water_mark, latest_per_key
from orderflow.schemas import RAW_ORDER, RAW_ORDER_ITEM, RAW_PAYMENT, staged_columns
from orderflow.sources.store import TableStore
from orderflow.streaming.sinks import SEQ, ExactlyOnceSink, MergeOnReadTable

ORDER_RANK = ["updated_ts", "etl_nr", "order_status", "channel", "customer_id", "order_date", "created_ts"]
PAYMENT_RANK = ["updated_ts", "etl_nr", "payment_status", "payment_mode", "payment_amount", "payment_ts", "order_id"]
PAYMENT_CONTENT = ["payment_id", "order_id", "payment_mode", "payment_status", "payment_amount", "payment_ts",
                   "updated_ts"]


def wall_clock_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock reads the zone-less ``ts``.

    Watermarks need zone-aware timestamps; pinning the zone to UTC keeps
    hourly windows on the wall-clock hours whatever the session zone is.
    """
    secs = F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp_ltz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), secs, F.lit("UTC"))


# Files per micro-batch: bounds each batch's size when a landing folder holds many files.
MAX_FILES_PER_TRIGGER = 1000


def change_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over all data available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_struct(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Streaming-friendly latest version per key: a grouped max over a
    struct ordered by ``order`` (NULL lowest), kept in the state store."""
    others = [c for c in df.columns if c != key and c not in order]
    return df.groupBy(key).agg(F.max(F.struct(*order, *others)).alias("_v")).select(
        key, *[F.col(f"_v.{c}").alias(c) for c in order + others]).select(*df.columns)


def _latest_table(store: TableStore, name: str, key: str, order: list[str]) -> MergeOnReadTable:
    return MergeOnReadTable(store, name, lambda df: latest_per_key(df, key, order + [SEQ]))


def latest_orders(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Current version of every order, maintained from the order change stream."""
    stream = change_stream(spark, source, RAW_ORDER, max_files_per_trigger)
    table = _latest_table(store, "orders_current", "order_id", ORDER_RANK)
    sink = ExactlyOnceSink(store, "orders_current", lambda s, updates, batch_id: table.apply(updates, batch_id))
    run_available(_latest_struct(stream, "order_id", ORDER_RANK).writeStream.outputMode("update")
                  .foreachBatch(sink), checkpoint)
    return table.current()


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("payment_status").agg(F.sum("payments").alias("payments"), F.max(SEQ).alias(SEQ)).filter(
        F.col("payments") != 0)


def payment_status_counts(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Running count of payments by the status of their current version.

    Each micro-batch's updated payments move one count from their previous
    status (looked up among the stored versions of just those payments) to
    their new one; both the versions and the count deltas are merge-on-read.
    """
    stream = change_stream(spark, source, RAW_PAYMENT, max_files_per_trigger)
    current = _latest_table(store, "payments_current", "payment_id", PAYMENT_RANK)
    counts = MergeOnReadTable(store, "payment_status_counts", _sum_counts)

    def merge(s: TableStore, updates: DataFrame, batch_id: int) -> None:
        new = updates.select("payment_status", F.lit(1).alias("payments"))
        stored = current.stored()
        if stored is not None:
            touched = stored.join(updates.select("payment_id"), "payment_id", "left_semi")
            old = current.resolve(touched).select("payment_status", F.lit(-1).alias("payments"))
            new = new.unionByName(old)
        counts.apply(new.groupBy("payment_status").agg(F.sum("payments").alias("payments")), batch_id)
        current.apply(updates, batch_id)

    sink = ExactlyOnceSink(store, "payment_status_counts", merge)
    run_available(_latest_struct(stream, "payment_id", PAYMENT_RANK).writeStream.outputMode("update")
                  .foreachBatch(sink), checkpoint)
    return counts.current().select("payment_status", F.col("payments").cast("long"))


def _first_delivery(df: DataFrame) -> DataFrame:
    return df.groupBy(*PAYMENT_CONTENT).agg(F.min("etl_nr").alias("etl_nr"), F.max(SEQ).alias(SEQ))


def dedup_payments(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Each distinct payment change row once, with its earliest delivery batch.

    Grouping treats NULLs as equal, and the state store remembers every row
    seen, so a re-sent row in a later micro-batch changes nothing.
    """
    stream = change_stream(spark, source, RAW_PAYMENT, max_files_per_trigger)
    firsts = stream.groupBy(*PAYMENT_CONTENT).agg(F.min("etl_nr").alias("etl_nr"))
    table = MergeOnReadTable(store, "payments_distinct", _first_delivery)
    sink = ExactlyOnceSink(store, "payments_distinct", lambda s, updates, batch_id: table.apply(updates, batch_id))
    run_available(firsts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return table.current()


def hourly_payments(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                    watermark: str = "6 hours", max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Payments and amounts per hour of ``payment_ts`` and status.

    Event-time windows close once the watermark (latest payment time seen
    less ``watermark``) passes their end; rows arriving after their window
    closed are dropped, and each closed window is appended once.  Rows
    without a payment time belong to no window.
    """
    stream = change_stream(spark, source, RAW_PAYMENT, max_files_per_trigger)
    timed = stream.withColumn("_event", wall_clock_instant(F.col("payment_ts"))).withColumn(
        "window_start", F.date_trunc("hour", "payment_ts"))
    hourly = (timed.withWatermark("_event", watermark)
              .groupBy(F.window("_event", "1 hour"), "window_start", "payment_status")
              .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").cast("decimal(22,2)").alias("amount")))
    out = hourly.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "payment_status", "payments", "amount")

    def merge(s: TableStore, batch: DataFrame, batch_id: int) -> None:
        s.append("hourly_payments", batch)

    sink = ExactlyOnceSink(store, "hourly_payments", merge)
    run_available(out.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    return store.read("hourly_payments")


def _latest_generation(key: str) -> Callable[[DataFrame], DataFrame]:
    """Rows of each key from the last delta (or base) that wrote the key."""
    def resolve(df: DataFrame) -> DataFrame:
        last = F.max(SEQ).over(Window.partitionBy(key))
        return df.withColumn("_last", last).filter(F.col(SEQ) == F.col("_last")).drop("_last")
    return resolve


def stage_order_items(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                      max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Continuous staging of order lines: each micro-batch is filtered by the
    staged table's high-water mark and upserted on ``item_id``.

    A micro-batch appends only its candidates; a key's rows are those of the
    last micro-batch that loaded it, which is the upsert's replacement rule.
    Rows are only replaced by strictly newer ones, so the high-water mark is
    the maximum over everything stored.
    """
    stream = change_stream(spark, source, RAW_ORDER_ITEM, max_files_per_trigger)
    cols = staged_columns("raw_order_item_src")
    table = MergeOnReadTable(store, "stg_order_item", _latest_generation("item_id"))

    def merge(s: TableStore, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols)
        stored = table.stored()
        if stored is not None:
            n, mark = high_water_mark(stored)
            rows = filter_newer(rows, mark) if n else rows
        table.apply(rows, batch_id)

    sink = ExactlyOnceSink(store, "stg_order_item", merge)
    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return table.current()
