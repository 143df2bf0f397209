"""Profiles of the raw landing tables and of their delivery batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.expressions import timestamp_literal
from orderflow.schemas import RAW_KEYS
from orderflow.sources.store import literal_rows

# White space removed at both ends when testing for padded text.
_PADDING = r"^\s+|\s+$"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, exact distinct values and, for text,
    empty, blank-padded and longest values (in code points).

    The table is unpivoted to ``(column, value)`` and reduced to distinct
    values with their counts in one aggregation; every figure is then a sum
    over those distinct values, so a column's distinct values cross the
    shuffle once, combined on the map side.  An empty table's columns count 0.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = df.columns
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("_p")).select("_p.column_name", "_p.v")
    none = T.StructType().add("column_name", "string").add("v", "string").add("n", "long")
    values = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")).union(
        literal_rows(df.sparkSession, [(c, None, 0) for c in cols], none))
    is_text = F.col("column_name").isin(sorted(text_cols)) if text_cols else F.lit(False)
    v = F.col("v")
    prof = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(v).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.length(v) == 0, F.col("n"))), F.lit(0)).alias("empty_count"),
        F.coalesce(F.sum(F.when(F.regexp_replace(v, _PADDING, "") != v, F.col("n"))), F.lit(0)).alias("padded_count"),
        F.max(F.length(v)).alias("max_length"),
    )
    none = F.lit(None)
    return prof.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("row_count").cast("long").alias("row_count"), F.col("null_count").cast("long").alias("null_count"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        F.when(is_text, F.col("empty_count")).otherwise(none).cast("long").alias("empty_count"),
        F.when(is_text, F.col("padded_count")).otherwise(none).cast("long").alias("padded_count"),
        F.when(is_text, F.col("max_length")).otherwise(none).cast("int").alias("max_length"),
    )


def batch_delivery_profile(raw: dict[str, DataFrame], batches: DataFrame) -> DataFrame:
    """Per batch and raw table: delivered, late, untimed and repeated rows.

    A row is repeated when its content (every column but ``etl_nr``) was
    delivered before or earlier in the same batch; so each batch's new rows
    are the contents whose first delivery it is.  ``etl_batches`` has a fixed
    size, so it is broadcast and its previous-cutoff window is tiny.
    """
    prev = batches.select(
        "etl_nr", F.lag("extract_upto_ts").over(Window.orderBy("etl_nr")).alias("prev_upto"))
    out = None
    for name, df in raw.items():
        content = [c for c in df.columns if c != "etl_nr"]
        delivered = df.join(F.broadcast(prev), "etl_nr").groupBy("etl_nr").agg(
            F.count(F.lit(1)).alias("delivered_rows"),
            F.count_if(F.col("updated_ts") < F.col("prev_upto")).alias("late_rows"),
            F.count_if(F.col("updated_ts").isNull()).alias("null_ts_rows"),
        )
        first = df.groupBy(*content).agg(F.min("etl_nr").alias("etl_nr")).groupBy("etl_nr").agg(
            F.count(F.lit(1)).alias("new_rows"))
        per_table = batches.select("etl_nr").join(delivered, "etl_nr", "left").join(first, "etl_nr", "left").select(
            "etl_nr", F.lit(name).alias("table_name"),
            F.coalesce("delivered_rows", F.lit(0)).cast("long").alias("delivered_rows"),
            F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
            F.coalesce("null_ts_rows", F.lit(0)).cast("long").alias("null_ts_rows"),
            (F.coalesce("delivered_rows", F.lit(0)) - F.coalesce("new_rows", F.lit(0))).cast("long").alias("repeat_rows"),
        )
        out = per_table if out is None else out.unionByName(per_table)
    return out


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each order."""
    versions = orders.filter(F.col("updated_ts").isNotNull()).select("order_id", "updated_ts", "order_status").distinct()
    w = Window.partitionBy("order_id").orderBy(F.col("updated_ts").asc(), F.col("order_status").asc_nulls_first())
    pairs = versions.select("order_id", F.lag("order_status").over(w).alias("from_status"),
                            F.col("order_status").alias("to_status"), F.row_number().over(w).alias("_rn"))
    moves = pairs.filter((F.col("_rn") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_order = moves.groupBy("from_status", "to_status", "order_id").agg(F.count(F.lit(1)).alias("t"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("t").cast("long").alias("transitions"), F.count(F.lit(1)).alias("orders"))


def late_rows_skipped(raw: DataFrame, table_name: str, after_etl_nr: int, mark: dt.datetime | None) -> DataFrame:
    """Rows delivered after ``after_etl_nr`` whose update time is not newer
    than the staged high-water ``mark``, so a strict time filter skips them."""
    key = RAW_KEYS[table_name]
    if mark is None:
        return raw.filter(F.lit(False)).select(
            F.lit(table_name).alias("table_name"), F.col(key).alias("row_id"), "etl_nr", "updated_ts",
            F.lit(None).cast("timestamp_ntz").alias("high_water_ts"))
    m = timestamp_literal(mark)
    return raw.filter((F.col("etl_nr") > F.lit(int(after_etl_nr)).cast("long")) & (F.col("updated_ts") <= m)).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("row_id"), "etl_nr", "updated_ts",
        m.alias("high_water_ts"))


def unloadable_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Quarantine list: rows with a NULL key, else with a NULL update time."""
    key = RAW_KEYS[table_name]
    reason = F.when(F.col(key).isNull(), F.lit("NULL_KEY")).when(F.col("updated_ts").isNull(), F.lit("NULL_UPDATED_TS"))
    return raw.select(F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("row_id"), "etl_nr",
                      reason.alias("reason")).filter(F.col("reason").isNotNull())
