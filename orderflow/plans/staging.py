"""Staging runs: load each raw table's visible rows into its staged table.

A run writes the rows it loads and nothing else, whatever the size of the staged table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.incremental import LoadStep, full_load, incremental_load, latest_load, latest_per_key
from orderflow.schemas import RAW_KEYS, staged_columns
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import UpsertedRuns, of_keys
from orderflow.sources.store import TableStore

# Staged table name of each raw table.
STAGED = {
    "raw_customer_src": "stg_customer",
    "raw_order_src": "stg_order",
    "raw_order_item_src": "stg_order_item",
    "raw_payment_src": "stg_payment",
}
TIME_FILTERED = ("raw_customer_src", "raw_order_src", "raw_order_item_src")

# Tie-break of the latest-version order load, after updated_ts and etl_nr.
LATEST_ORDER_RANK = ["updated_ts", "etl_nr", "order_status", "channel", "customer_id", "order_date", "created_ts"]


@dataclass(frozen=True)
class StageOutcome:
    """What one load wrote, and the staged table after it."""

    written: DataFrame
    stored: DataFrame


def load_step(raw_name: str, visible: DataFrame, existing: DataFrame | None,
              lookback: dt.timedelta | None = None) -> LoadStep:
    """The load rule of one raw table: time-filtered upsert for customers,
    orders and lines; full upsert for payments."""
    visible = visible.select(*staged_columns(raw_name))
    key = RAW_KEYS[raw_name]
    if raw_name in TIME_FILTERED:
        return incremental_load(visible, existing, key, "updated_ts", lookback)
    return full_load(visible, existing, key)


def staged_table(store: TableStore, raw: RawTables, raw_name: str) -> UpsertedRuns:
    """The staged table of ``raw_name`` in the store's folder."""
    schema = raw.by_name()[raw_name].select(*staged_columns(raw_name)).schema
    return UpsertedRuns(store.spark, f"{store.root}/{STAGED[raw_name]}", schema, RAW_KEYS[raw_name])


def _of_delivered_keys(visible: DataFrame, key: str, since: int) -> DataFrame:
    """All visible rows of the keys delivered after batch ``since``, and all rows without a key."""
    news = visible.where((F.col("etl_nr") > int(since)) | F.col("etl_nr").isNull())
    return of_keys(visible, news.select(key)).unionByName(visible.where(F.col(key).isNull()))


def stage_table(store: TableStore, raw: RawTables, raw_name: str, run: int, upto: int | None,
                since: int | None = None, lookback: dt.timedelta | None = None) -> StageOutcome:
    """Staging load number ``run`` of ``raw_name`` over the rows of batches up to ``upto``.

    ``since`` is the batch up to which the last run loaded.  A full upsert replaces every key by
    the same rows as before unless it was delivered again, so only keys delivered since are written.
    """
    target = staged_table(store, raw, raw_name)
    visible = raw.upto(upto).by_name()[raw_name]
    if since is not None and raw_name not in TIME_FILTERED:
        visible = _of_delivered_keys(visible, RAW_KEYS[raw_name], since)
    # Replaced rows are never newer than those that replaced them, so the time mark holds over both.
    written = target.write(run, load_step(raw_name, visible, target.written(before=run), lookback).loaded)
    return StageOutcome(written, target.read(run))


def stage_all(store: TableStore, raw: RawTables, run: int, upto: int | None, since: int | None = None,
              names: list[str] | None = None) -> dict[str, StageOutcome]:
    """One staging run of the four tables.  The tables are independent, so
    their loads are submitted as concurrent Spark jobs."""
    names = names or list(STAGED)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(stage_table, store, raw, name, run, upto, since) for name in names}
        return {name: f.result() for name, f in futures.items()}


def stage_orders_latest(store: TableStore, raw: RawTables, run: int, upto: int | None,
                        table: str = "stg_order_latest") -> DataFrame:
    """Staged orders holding only the latest version of each order.  Each run stores the latest
    of its own rows, with ``etl_nr`` for the tie-break; the latest of all runs is found on reading."""
    visible = raw.upto(upto).orders.select(*staged_columns("raw_order_src"), "etl_nr")
    target = UpsertedRuns(store.spark, f"{store.root}/{table}", visible.schema, "order_id")
    step = latest_load(visible, target.written(before=run), "order_id", LATEST_ORDER_RANK)
    target.write(run, latest_per_key(step.loaded, "order_id", LATEST_ORDER_RANK))
    return latest_per_key(target.written(before=run + 1), "order_id", LATEST_ORDER_RANK)
