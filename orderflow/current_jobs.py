"""Ready-to-run jobs on current versions, named tables and monitoring.

Like those in :mod:`orderflow.jobs`, each takes ``(spark, folder)`` with the raw landing tables
in ``folder``.  Jobs with ``kept_in`` keep their tables in that shared folder and take in only
what is new when they are called with it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.context import RunContext
from orderflow.operators import current, customers, monitoring, sales_analysis
from orderflow.operators.clusters import customer_clusters
from orderflow.plans import audits, named_build, order_products
from orderflow.plans.nightly import batch_numbers, replay_staging
from orderflow.plans.staging import STAGED, staged_table
from orderflow.schemas import RAW_KEYS
from orderflow.sources.named import NamedTables
from orderflow.sources.raw import RawTables
from orderflow.sources.runs import KeyedRuns


def _current(spark: SparkSession, folder: str) -> RawTables:
    return current.current_versions(RawTables.load(spark, folder))


# ---- orders and products --------------------------------------------------------

def stream_fact_incremental(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """The order fact over current versions, kept up to date from the four change streams."""
    from orderflow.streaming.current_fact import keep_fact_current

    # The glob matches a table whether it is one file or a folder of part files.
    source = lambda table: f"{folder.rstrip('/')}/{table}.parquet*"
    return keep_fact_current(spark, source, jobs.workspace(spark, kept_in).root)


def _products(spark: SparkSession, folder: str, kept_in: str | None, deliveries: list[int] | None = None) -> KeyedRuns:
    """The published table of orders and products after the given deliveries, by default a first
    load and then all others."""
    raw = RawTables.load(spark, folder)
    numbers = batch_numbers(raw.batches)
    table = order_products.published(spark, f"{jobs.workspace(spark, kept_in).root}/order_products")
    order_products.bring_up_to(table, raw, *(deliveries or [jobs.FIRST_LOAD_UPTO, *numbers[-1:]]))
    return table


def _each_delivery(spark: SparkSession, folder: str, kept_in: str | None) -> KeyedRuns:
    return _products(spark, folder, kept_in, batch_numbers(RawTables.load(spark, folder).batches))


def order_product_fact(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """One current row per order and product, so that revenue adds up without counting versions
    or payments twice."""
    return _products(spark, folder, kept_in).read()


def order_product_changes(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """What each delivery inserted, updated and deleted in the table of orders and products."""
    return order_products.changes(_each_delivery(spark, folder, kept_in))


def revenue_restatement(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """Each month's realized revenue as it stood after each delivery."""
    return order_products.restatement(_each_delivery(spark, folder, kept_in))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Who still owes money and who is due a refund, per order."""
    return current.order_settlement(_current(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often bought in the same orders, for every product."""
    return sales_analysis.bought_together(order_product_fact(spark, folder))


def sales_total_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """How the billed amount turns, step by step, into the total of the published sales table."""
    load = jobs.two_run_load(spark, folder)
    staged = load.staged_all()
    return sales_analysis.sales_total_bridge(
        current.current_rows(load.raw.items, "raw_order_item_src"), staged["raw_order_src"], staged["raw_customer_src"],
        staged["raw_order_item_src"], staged["raw_payment_src"], load.publish_sales("append"))


# ---- customers --------------------------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name, email, country and status each customer had from when to when."""
    return customers.customer_history(RawTables.load(spark, folder).customers)


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person or business, with all orders and revenue of its customer ids."""
    store, raw = jobs.workspace(spark), RawTables.load(spark, folder)
    masters = store.write("customer_masters", customers.master_ids(raw.customers, customer_clusters(raw.customers, store)))
    return customers.customer_master(raw, masters, current.current_rows(raw.orders, "raw_order_src"), order_product_fact(spark, folder))


def customer_account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's account statement, with the balance after each entry."""
    store, now = jobs.workspace(spark), _current(spark, folder)
    return customers.account_ledger(now, current.order_settlement(now), lambda rows: store.write("ledger_ranges", rows))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month buy again in later months, and for how much."""
    return customers.cohort_retention(order_product_fact(spark, folder))


# ---- monitoring -----------------------------------------------------------------------

def staging_drift(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """Keys whose staged state, after all deliveries, differs from a full refresh."""
    store, raw = jobs.workspace(spark, kept_in), RawTables.load(spark, folder)
    replay_staging(store, raw)
    out = None
    for name in ("raw_customer_src", "raw_order_src", "raw_order_item_src"):
        part = monitoring.staging_drift(raw.by_name()[name], staged_table(store, raw, name).read(), name)
        out = part if out is None else out.union(part)
    return out


def audit_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Where the gross audit's failures concentrate, by the values of the descriptive columns."""
    return monitoring.failure_causes(jobs.publish_order_fact(spark, folder))


def audit_history_trend(spark: SparkSession, folder: str, kept_in: str | None = None) -> DataFrame:
    """Since when has each audited table failed?"""
    return monitoring.audit_trend(jobs.nightly_batch_run(spark, folder, kept_in))


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that are stored in several spellings."""
    return monitoring.code_variants(RawTables.load(spark, folder).by_name())


REFERENCES = [
    monitoring.Reference("raw_order_src", "customer_id", "raw_customer_src"),
    monitoring.Reference("raw_order_item_src", "order_id", "raw_order_src"),
    monitoring.Reference("raw_payment_src", "order_id", "raw_order_src"),
]


def declared_key_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Do the keys and references that the models rely on hold in the built tables?"""
    load = jobs.two_run_load(spark, folder)
    ctx = RunContext.from_batches(load.raw.batches, jobs.AUDIT_BATCH)
    tables = load.staged_all() | {"fct_order_analytics": load.publish_fact()}
    audits.gross_audit(load.store, tables["fct_order_analytics"], ctx)
    audits.sum_audit(load.store, tables["raw_order_item_src"], load.publish_sales("append"), ctx)
    keys = RAW_KEYS | {"fct_order_analytics": "fct_order_sk"}
    for name, detail in ((audits.GROSS_HEADER, False), (audits.SUM_HEADER, False), (audits.GROSS_DETAIL, True), (audits.SUM_DETAIL, True)):
        tables[name] = audits.read_audit(load.store, name, detail)
        keys[name] = "dq_detail_sk" if detail else "dq_header_sk"
    return monitoring.key_tests(tables, keys, REFERENCES)


def named_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models twice as named tables, the second run from what the first left, and
    count the rows under each name after both."""
    base = f"orderflow_{uuid.uuid4().hex}"
    root = jobs.workspace(spark).root
    for schema in (f"{base}_landing", f"{base}_models"):
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{root}/{schema}'")
    for name in (*STAGED, "etl_batches"):
        spark.sql(f"CREATE VIEW {base}_landing.{name} AS SELECT * FROM parquet.`{folder.rstrip('/')}/{name}.parquet`")
    counts = []
    for column, etl_nr in (("run1_rows", jobs.FIRST_LOAD_UPTO), ("run2_rows", jobs.AUDIT_BATCH)):
        landing = RawTables.from_catalog(spark, f"{base}_landing")
        models = NamedTables(spark, f"{base}_models")
        named_build.build_models(landing, models, RunContext.from_batches(landing.batches, etl_nr))
        counts.append(models.append(f"{column}_counted", named_build.row_counts(models, column)))
    return counts[0].join(counts[1], "model_name")
