"""Ready-to-run jobs over a folder of raw landing tables.

Each job takes ``(spark, folder)``: ``folder`` holds ``raw_customer_src``,
``raw_order_src``, ``raw_order_item_src``, ``raw_payment_src`` and
``etl_batches`` as Parquet.  Jobs that store tables write them in a new
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``)
and return a DataFrame read back from storage.  Replays and streams also take
``kept_in``, a shared folder for their tables and progress: called again with
the same one, they continue after the last completed batch.

The two-run scenario used by most jobs: run 1 loads the deliveries up to
:data:`FIRST_LOAD_UPTO` into empty targets, run 2 offers every delivered row.
Audits stamp :data:`AUDIT_BATCH`, the last delivery batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.context import RunContext
from orderflow.functions.expressions import surrogate_key, surrogate_key_text
from orderflow.operators import marts, quality
from orderflow.operators.reconcile import hashed
from orderflow.plans import audits
from orderflow.plans import staging
from orderflow.plans.staging import STAGED, stage_table
from orderflow.plans.two_runs import TwoRunLoad
from orderflow.schemas import (
    AUDIT_DETAIL_COLUMNS,
    AUDIT_HEADER_COLUMNS,
    FACT_COLUMNS,
    RAW_KEYS,
    RECON_KEYS,
    RECON_VALUES,
    staged_columns,
)
from orderflow.sources.raw import RawTables
from orderflow.sources.store import TableStore, literal_rows, shared_root

FIRST_LOAD_UPTO = 20241202001
AUDIT_BATCH = 20260202001
DEFAULT_BATCH = 0


def workspace(spark: SparkSession, kept_in: str | None = None) -> TableStore:
    """The store in ``kept_in``, or a fresh one under the session's shared
    checkpoint folder."""
    if kept_in:
        return TableStore(spark, kept_in)
    root = shared_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return TableStore.fresh(spark, root)


def two_run_load(spark: SparkSession, folder: str) -> TwoRunLoad:
    return TwoRunLoad(workspace(spark), RawTables.load(spark, folder), FIRST_LOAD_UPTO)


def _audit_context(load: TwoRunLoad, etl_nr: int = AUDIT_BATCH) -> RunContext:
    return RunContext.from_batches(load.raw.batches, etl_nr)


# ---- staging ----------------------------------------------------------------

def _staged_after_two_runs(spark: SparkSession, folder: str, raw_name: str) -> DataFrame:
    return two_run_load(spark, folder).staged(raw_name, 2).select(*staged_columns(raw_name))


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers after the two-run load (time-filtered upsert)."""
    return _staged_after_two_runs(spark, folder, "raw_customer_src")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders after the two-run load (time-filtered upsert)."""
    return _staged_after_two_runs(spark, folder, "raw_order_src")


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines after the two-run load (time-filtered upsert)."""
    return _staged_after_two_runs(spark, folder, "raw_order_item_src")


def stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments after the two-run load (full upsert, no time filter)."""
    return _staged_after_two_runs(spark, folder, "raw_payment_src")


def stage_orders_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders keeping only each order's latest version."""
    store, raw = workspace(spark), RawTables.load(spark, folder)
    staging.stage_orders_latest(store, raw, 1, FIRST_LOAD_UPTO)
    return staging.stage_orders_latest(store, raw, 2, None).select(*staged_columns("raw_order_src"))


def incremental_lookback_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order staging whose second run also reloads the last seven days."""
    store, raw = workspace(spark), RawTables.load(spark, folder)
    stage_table(store, raw, "raw_order_src", 1, FIRST_LOAD_UPTO)
    out = stage_table(store, raw, "raw_order_src", 2, None, lookback=dt.timedelta(days=7))
    return out.stored.select(*staged_columns("raw_order_src"))


def _bag_difference_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in one bag and not the other, both ways (one-row frame ``n``).  Only 128-bit hashes
    of the rows are shuffled."""
    row = [hashed(a.columns).alias("_h"), hashed(a.columns, F.lit("row")).alias("_g")]
    signed = a.select(*row, F.lit(1).alias("_s")).unionByName(b.select(*row, F.lit(-1).alias("_s")))
    net = signed.groupBy("_h", "_g").agg(F.sum("_s").alias("_net"))
    return net.agg(F.coalesce(F.sum(F.abs("_net")), F.lit(0)).cast("long").alias("n"))


def staging_rerun_noop(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat run 2 of all four staging loads and show that nothing changes."""
    load = two_run_load(spark, folder)
    rows = []
    for raw_name in STAGED:
        first = load.staged(raw_name, 2)
        again = load.staged(raw_name, 3)
        diff = _bag_difference_count(first, again)
        rows.append(
            first.agg(F.count(F.lit(1)).alias("rows_after_first"))
            .crossJoin(again.agg(F.count(F.lit(1)).alias("rows_after_repeat")))
            .crossJoin(diff.select(F.col("n").alias("changed_rows")))
            .select(F.lit(raw_name).alias("table_name"), "rows_after_first", "rows_after_repeat", "changed_rows")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---- marts --------------------------------------------------------------------

def order_timing(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    return marts.order_timing(load.staged("raw_order_src"), load.staged("raw_payment_src"))


def tax_and_gross(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    return marts.tax_and_gross(load.staged("raw_order_item_src"), load.staged("raw_order_src"),
                               load.staged("raw_customer_src"))


def order_line_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched order-line fact rebuilt from the staged tables after run 2."""
    return two_run_load(spark, folder).fact(2)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    return load.store.write("int_sales_order", load.rollup(2))


def sales_rollup_deduped(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).rollup(2, dedupe_payments=True)


def gross_audit_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Did the order fact pass the gross-amount audit, and how many rows failed?"""
    return quality.gross_slice(two_run_load(spark, folder).fact(2))


# ---- publication ----------------------------------------------------------------

def publish_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).publish_fact()


def publish_order_fact_two_column_key(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).publish_fact(["order_id", "product_code"])


def publish_order_fact_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat run 2 of the fact publish: keyed rows stay, NULL-key rows pile up."""
    load = two_run_load(spark, folder)
    before = load.publish_fact()
    after = load.republish_fact()
    keyed = _bag_difference_count(before.filter(F.col("fct_order_sk").isNotNull()),
                                  after.filter(F.col("fct_order_sk").isNotNull()))
    return (
        before.agg(F.count(F.lit(1)).alias("rows_before"))
        .crossJoin(after.agg(F.count(F.lit(1)).alias("rows_after")))
        .crossJoin(keyed.select(F.col("n").alias("keyed_changed")))
        .select("rows_before", "rows_after", "keyed_changed",
                (F.col("rows_after") - F.col("rows_before")).alias("null_key_rows_added"))
    )


def publish_sales_append(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).publish_sales("append")


def publish_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).publish_sales("upsert")


# ---- audits --------------------------------------------------------------------

def _batch_rows(df: DataFrame, etl_nr: int) -> DataFrame:
    return df.filter(F.col("etl_nr") == F.lit(int(etl_nr)).cast("long"))


def dq_gross_header(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    audits.gross_audit_header(load.store, load.publish_fact(), _audit_context(load))
    return _batch_rows(audits.read_audit(load.store, audits.GROSS_HEADER), AUDIT_BATCH)


def dq_gross_detail(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    audits.gross_audit(load.store, load.publish_fact(), _audit_context(load))
    return _batch_rows(audits.read_audit(load.store, audits.GROSS_DETAIL, detail=True), AUDIT_BATCH)


def dq_gross_detail_order_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Gross audit details for the default batch 0 with ``<order>-<product>`` record ids."""
    load = two_run_load(spark, folder)
    audits.gross_audit(load.store, load.publish_fact(), RunContext(DEFAULT_BATCH), quality.RECORD_ID_ORDER_PRODUCT)
    return _batch_rows(audits.read_audit(load.store, audits.GROSS_DETAIL, detail=True), DEFAULT_BATCH)


def dq_sum_header(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    audits.sum_audit_header(load.store, load.staged("raw_order_item_src"), load.publish_sales("append"),
                            _audit_context(load))
    return _batch_rows(audits.read_audit(load.store, audits.SUM_HEADER), AUDIT_BATCH)


def dq_sum_detail(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    audits.sum_audit(load.store, load.staged("raw_order_item_src"), load.publish_sales("append"), _audit_context(load))
    return _batch_rows(audits.read_audit(load.store, audits.SUM_DETAIL, detail=True), AUDIT_BATCH)


def dq_sum_header_preaggregated(spark: SparkSession, folder: str) -> DataFrame:
    load = two_run_load(spark, folder)
    return quality.sum_header(load.staged("raw_order_item_src"), load.publish_sales("append"),
                              _audit_context(load), preaggregated=True)


def _header_with_details(store: TableStore) -> DataFrame:
    headers = audits.read_audit(store, audits.GROSS_HEADER)
    details = audits.read_audit(store, audits.GROSS_DETAIL, detail=True)
    counts = details.groupBy("etl_nr").agg(F.count(F.lit(1)).alias("detail_rows"))
    return headers.join(counts, "etl_nr", "left").select(
        "etl_nr", "dq_header_sk", "status_cd", "failed_cnt", "total_cnt",
        F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"),
    )


def audit_rerun_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Audit run 1's batch, then the last batch twice: the repeat adds nothing."""
    load = two_run_load(spark, folder)
    audits.gross_audit(load.store, load.publish_fact(run=1), _audit_context(load, FIRST_LOAD_UPTO))
    ctx = _audit_context(load)
    audits.gross_audit(load.store, load.publish_fact(), ctx)
    audits.gross_audit(load.store, load.store.read("fct_order_analytics"), ctx)
    return _header_with_details(load.store)


def audit_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A stop between header and details, then a full rerun of the audit."""
    load = two_run_load(spark, folder)
    ctx = _audit_context(load)
    fact = load.publish_fact()
    audits.gross_audit_header(load.store, fact, ctx)
    audits.gross_audit(load.store, fact, ctx)
    headers = _batch_rows(audits.read_audit(load.store, audits.GROSS_HEADER), AUDIT_BATCH)
    details = _batch_rows(audits.read_audit(load.store, audits.GROSS_DETAIL, detail=True), AUDIT_BATCH)
    return (
        headers.agg(F.count(F.lit(1)).alias("header_rows"), F.max("failed_cnt").alias("failed_cnt"))
        .crossJoin(details.agg(F.count(F.lit(1)).alias("detail_rows")))
        .select(F.lit(AUDIT_BATCH).cast("long").alias("etl_nr"), "header_rows", "detail_rows", "failed_cnt")
    )


def audit_header_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Header keys of every batch and audited table: text, MD5 and 60-bit key."""
    batches = RawTables.load(spark, folder).batches.select("etl_nr")
    tables = literal_rows(spark, [(quality.GROSS_RULE.target_table_nm,), (quality.SUM_RULE.target_table_nm,)],
                          StructType.fromDDL("target_table_nm string"))
    keyed = batches.crossJoin(F.broadcast(tables))
    text = surrogate_key_text(F.col("etl_nr"), F.col("target_table_nm"))
    return keyed.select(
        "etl_nr", "target_table_nm", text.alias("key_text"), F.md5(text).alias("md5_hex"),
        surrogate_key(F.col("etl_nr"), F.col("target_table_nm")).alias("dq_header_sk"),
    )


def nightly_batch_run(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    from orderflow.plans.nightly import nightly_replay

    return nightly_replay(workspace(spark, kept_in), RawTables.load(spark, folder))


def staging_batch_replay(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    from orderflow.plans.nightly import replay_staging

    return replay_staging(workspace(spark, kept_in), RawTables.load(spark, folder))


# ---- reconciliation --------------------------------------------------------------

SOURCE_EXTRACT = "consistency_src_fct_order_analytics"
TARGET_EXTRACT = "consistency_tgt_fct_order_analytics"


def _extracts(load: TwoRunLoad) -> tuple[DataFrame, DataFrame]:
    """Both consistency extracts, stored as named snapshots and read back.
    The recomputation and the publication are independent, so they run as
    concurrent jobs."""
    src = load._cache.get(SOURCE_EXTRACT)
    if src is None:
        load.hot_customers(1), load.hot_customers(2)
        src, _ = load.in_parallel(lambda: load.store.write(SOURCE_EXTRACT, load.source_extract()), load.publish_fact)
        load._cache[SOURCE_EXTRACT] = src
    tgt = load._cache.get(TARGET_EXTRACT)
    if tgt is None:
        # The published table's files never change once committed, so the
        # snapshot links them instead of copying.
        load.publish_fact()
        tgt = load._cache[TARGET_EXTRACT] = load.store.link(TARGET_EXTRACT, ["fct_order_analytics"]).select(*FACT_COLUMNS)
    return src, tgt


def recon_source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The fact recomputed with 110% gross everywhere, stored as the source extract."""
    return _extracts(two_run_load(spark, folder))[0]


def recon_target_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the published fact, stored as the target extract."""
    return _extracts(two_run_load(spark, folder))[1]


def _compare(load: TwoRunLoad) -> tuple[DataFrame, DataFrame]:
    from orderflow.operators.reconcile import differing_rows, keyed_compare

    src, tgt = _extracts(load)
    rows = differing_rows(src, tgt, RECON_KEYS, RECON_VALUES, lambda keys: load.store.write("differing_keys", keys))
    return keyed_compare(*rows, RECON_KEYS, RECON_VALUES, sum(side.count() for side in rows)), tgt


def recon_keyed_compare(spark: SparkSession, folder: str) -> DataFrame:
    return _compare(two_run_load(spark, folder))[0]


def recon_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per value column of the keyed comparison: differing rows and keys, and
    the missing rows on each side."""
    from orderflow.operators.reconcile import compare_summary

    return compare_summary(_compare(two_run_load(spark, folder))[0], RECON_KEYS)


def recon_audit_header(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.reconcile import compare_header

    load = two_run_load(spark, folder)
    diffs, tgt = _compare(load)
    return compare_header(diffs, tgt, RECON_KEYS, _audit_context(load))


def delimited_extract_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source extract as '|' records by the key and value layouts
    and read them back with declared types."""
    from orderflow.schemas import FACT
    from orderflow.sources.delimited import read_records, write_records

    load = two_run_load(spark, folder)
    src, _ = _extracts(load)
    base = f"{load.store.root}/{SOURCE_EXTRACT}_records"
    write_records(src, f"{base}/data", f"{base}/rejects", RECON_KEYS, RECON_VALUES)
    layout = StructType([FACT[c] for c in RECON_KEYS + RECON_VALUES])
    return read_records(spark, f"{base}/data", layout).select(*[c for c in FACT_COLUMNS if c != "fct_order_sk"])


# ---- reports over the fact ---------------------------------------------------------

def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_load(spark, folder).fact(2)


def value_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import value_segment_counts as report

    return report(two_run_load(spark, folder).staged("raw_order_item_src"))


def revenue_impact_summary(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import revenue_impact_summary as report

    return report(_fact(spark, folder))


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import revenue_by_country_month as report

    return report(_fact(spark, folder))


def daily_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import daily_order_revenue as report

    return report(_fact(spark, folder))


def channel_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import channel_payment_mix as report

    return report(_fact(spark, folder))


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import customer_order_totals as report

    return report(_fact(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import top_products_by_revenue as report

    return report(_fact(spark, folder))


def failed_payment_rate_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import failed_payment_rate_by_mode as report

    return report(_fact(spark, folder))


def pay_latency_stats_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import pay_latency_stats_by_channel as report

    return report(_fact(spark, folder))


def pay_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import pay_latency_quantiles_approx as report

    return report(_fact(spark, folder))


def distinct_customers_per_country_approx(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import distinct_customers_per_country_approx as report

    return report(_fact(spark, folder))


def heavy_hitter_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.analytics import heavy_hitter_products

    return heavy_hitter_products(RawTables.load(spark, folder).items)


# ---- integrity -------------------------------------------------------------------

def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.integrity import referential_orphans as report

    raw = RawTables.load(spark, folder)
    return report(raw.customers, raw.orders, raw.items, raw.payments)


def fact_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.integrity import fact_key_collisions as report

    return report(_fact(spark, folder))


def duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.integrity import duplicate_fact_keys as report

    return report(_fact(spark, folder))


def payment_fanout_orders(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.integrity import payment_fanout_orders as report

    return report(two_run_load(spark, folder).staged("raw_payment_src"))


def unpaid_orders_missing_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.integrity import unpaid_orders_missing_from_sales as report

    load = two_run_load(spark, folder)
    return report(load.fact(2), load.rollup(2))


# ---- raw-table profiles ------------------------------------------------------------

def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.profiling import column_profile

    out = None
    for name, df in RawTables.load(spark, folder).by_name().items():
        p = column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def batch_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.profiling import batch_delivery_profile as report

    raw = RawTables.load(spark, folder)
    return report(raw.by_name(), raw.batches)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    from orderflow.operators.profiling import order_status_transitions as report

    return report(RawTables.load(spark, folder).orders)


def late_rows_skipped(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows after the first load that the strict time filter never stages."""
    from orderflow.operators.incremental import high_water_mark
    from orderflow.operators.profiling import late_rows_skipped as report

    load = two_run_load(spark, folder)
    out = None
    for name in ("raw_customer_src", "raw_order_src", "raw_order_item_src"):
        _, mark = high_water_mark(load.staged(name, 1))
        part = report(load.raw.by_name()[name], name, FIRST_LOAD_UPTO, mark)
        out = part if out is None else out.unionByName(part)
    return out


def raw_unloadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of rows the incremental loads cannot place, written
    beside the staged tables."""
    from orderflow.operators.profiling import unloadable_rows

    store, raw = workspace(spark), RawTables.load(spark, folder)
    out = None
    for name, df in raw.by_name().items():
        part = unloadable_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return store.write("raw_quarantine", out)


# ---- analyses ---------------------------------------------------------------------

def duplicate_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked, transitively, by a shared normalised email."""
    from orderflow.operators.clusters import customer_clusters

    return customer_clusters(RawTables.load(spark, folder).customers, workspace(spark))


def payment_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of each held-out payment (``payment_id % 5 == 0``)."""
    from orderflow.operators.model import payment_failure_scores

    raw = RawTables.load(spark, folder)
    return payment_failure_scores(raw.customers, raw.orders, raw.items, raw.payments, workspace(spark))


def order_revenue_forecast(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Daily realized revenue for the four weeks after the last batch run."""
    from orderflow.operators.forecast import revenue_forecast

    load = two_run_load(spark, folder)
    last_run = load.raw.batches.agg(F.max("controlm_o_dt")).first()[0]
    return revenue_forecast(load.fact(2), last_run + dt.timedelta(days=1), days)


# ---- streams -----------------------------------------------------------------------

def _stream_run(spark: SparkSession, folder: str, name: str, table: str, kept_in: str | None):
    from orderflow.streaming import jobs as streams

    store = workspace(spark, kept_in)
    # The glob matches the table whether it is one file or a folder of part files.
    source = f"{folder.rstrip('/')}/{table}.parquet*"
    return streams, store, source, f"{store.root}/_checkpoints/{name}"


def stream_latest_orders(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """Current version of every order, from the order change rows read as a stream."""
    streams, store, source, ckpt = _stream_run(spark, folder, "latest_orders", "raw_order_src", kept_in)
    return streams.latest_orders(spark, source, store, ckpt)


def stream_payment_status_counts(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    streams, store, source, ckpt = _stream_run(spark, folder, "payment_status_counts", "raw_payment_src", kept_in)
    return streams.payment_status_counts(spark, source, store, ckpt)


def stream_dedup_payments(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    streams, store, source, ckpt = _stream_run(spark, folder, "dedup_payments", "raw_payment_src", kept_in)
    return streams.dedup_payments(spark, source, store, ckpt)


def stream_hourly_payments_windowed(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    streams, store, source, ckpt = _stream_run(spark, folder, "hourly_payments", "raw_payment_src", kept_in)
    return streams.hourly_payments(spark, source, store, ckpt)


def stream_stage_order_items(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    streams, store, source, ckpt = _stream_run(spark, folder, "stage_order_items", "raw_order_item_src", kept_in)
    return streams.stage_order_items(spark, source, store, ckpt)
