"""Current versions, tables kept up to date by affected keys, running totals and monitoring.
All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest

import order_model
from orderflow import current_jobs
from orderflow.operators.current import current_versions, order_products
from orderflow.operators.running import running_totals
from orderflow.plans import order_products as published
from orderflow.schemas import  RAW_SCHEMAS
from orderflow.sources.raw import RawTables
from orderflow.streaming.current_fact import keep_fact_current

T = dt.datetime(2025, 3, 1, 8)
HOUR = dt.timedelta(hours=1)


def _raw_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Versions of few customers, orders, lines and payments that often move to another owner."""
    rng = random.Random(seed)
    when = lambda: rng.choice([None, *[T + k * HOUR for k in range(8)]])
    pick = lambda *values: rng.choice(values)
    rows = {
        "raw_customer_src": [(rng.randint(1, 5), pick("Ann", "Bo", None), None, pick("US", "DE", None), "ACTIVE", T, when(), rng.randint(1, 4))
                             for _ in range(14)],
        "raw_order_src": [(rng.randint(1, 12), rng.randint(1, 6), pick(T.date(), None), pick("OPEN", "CANCELLED", "DELIVERED"), "WEB", T, when(),
                           rng.randint(1, 4)) for _ in range(40)],
        "raw_order_item_src": [(rng.randint(1, 13), rng.randint(1, 25), pick("P1", "P2", None), pick(1, 2, None), D("2.50"),
                                pick(D("2.50"), D("60.15"), D("300.00"), None), when(), rng.randint(1, 4)) for _ in range(70)],
        "raw_payment_src": [(rng.randint(1, 12), rng.randint(1, 13), "CARD", pick("COMPLETED", "FAILED", "PENDING"), D("9.00"), when(), when(),
                             rng.randint(1, 4)) for _ in range(30)],
    }
    return {name: r + r[:3] for name, r in rows.items()}


def _frames(spark, rows) -> RawTables:
    return RawTables(*[spark.createDataFrame(rows[n], s) for n, s in RAW_SCHEMAS.items()], None)


def _expected_fact(rows) -> Counter:
    """The fact of current versions, worked out row by row."""
    key = {"raw_customer_src": "customer_id", "raw_order_src": "order_id", "raw_order_item_src": "item_id", "raw_payment_src": "payment_id"}
    ties = {"raw_order_src": ["order_status", "channel", "customer_id", "order_date", "created_ts"],
            "raw_payment_src": ["payment_status", "payment_mode", "payment_amount", "payment_ts", "order_id"]}
    found = {}
    for name, schema in RAW_SCHEMAS.items():
        columns = schema.fieldNames()
        order = ["updated_ts", "etl_nr", *ties.get(name, columns)]
        best = {}
        for row in (dict(zip(columns, r)) for r in rows[name]):
            rank = [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in order]
            if row[key[name]] not in best or rank > best[row[key[name]]][0]:
                best[row[key[name]]] = rank, row
        found[name] = [row for _, row in best.values()]
    fact, _ = order_model._marts(*[found[n] for n in ("raw_order_src", "raw_customer_src", "raw_order_item_src", "raw_payment_src")])
    return Counter(tuple(r.values()) for r in fact.to_pylist())


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_fact_in_any_order_and_across_restarts(spark, seed):
    rows, rng = _raw_rows(seed), random.Random(seed)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="fact-")
    source = lambda name: f"{landing}/{name}"
    shuffled = {name: rng.sample(r, len(r)) for name, r in rows.items()}
    for part in range(3):
        for name, r in shuffled.items():
            spark.createDataFrame(r[part::3], RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(source(name))
        # Each call is a restart; the last one takes one file of each table at a time.
        got = keep_fact_current(spark, source, root, max_files_per_trigger=1 if part == 2 else None)
    assert Counter(tuple(r) for r in got.collect()) == _expected_fact(rows)
    assert Counter(tuple(r) for r in keep_fact_current(spark, source, root).collect()) == _expected_fact(rows)


def test_orders_and_products_follow_each_delivery(spark):
    raw = _frames(spark, _raw_rows(3))
    table = published.published(spark, tempfile.mkdtemp(prefix="products-"))
    copy = {}
    for etl_nr in (1, 2, 3, 4, 4):
        published.bring_up_to(table, raw, etl_nr)
        want = Counter(order_products(current_versions(raw.upto(etl_nr))).collect())
        assert want and Counter(table.read().collect()) == want
    for row in sorted(published.changes(table).collect(), key=lambda r: r.etl_nr):
        pair = row.order_id, row.product_code
        assert (pair in copy) == (row.change_type != "INSERT")
        copy.pop(pair, None)
        if row.change_type != "DELETE":
            copy[pair] = tuple(row)[1:3] + tuple(row)[4:]
    assert Counter(copy.values()) == Counter(tuple(r) for r in want)


@pytest.mark.parametrize("report", [published.changes, published.restatement])
def test_deliveries_taken_in_together_or_one_by_one(spark, report):
    """One pass over the history stores every delivery as its own run, also after an earlier one."""
    raw = _frames(spark, _raw_rows(5))
    found = []
    for steps in ([(1, 2, 3, 4)], [(1,), (2, 3, 4)], [(1,), (2,), (3,), (4,)]):
        table = published.published(spark, tempfile.mkdtemp(prefix="products-"))
        for runs in steps:
            published.bring_up_to(table, raw, *runs)
        assert {r.run for r in table.completed().collect()} == {1, 2, 3, 4}
        found.append(Counter(report(table).collect()))
    assert found[0] and found[0] == found[1] == found[2]


def test_a_stopped_run_is_not_seen_and_is_repeated(spark):
    raw = _frames(spark, _raw_rows(4))
    table = published.published(spark, tempfile.mkdtemp(prefix="products-"))
    published.bring_up_to(table, raw, 2)
    before = Counter(table.read().collect())

    def fail(keys):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.write(4, raw.orders.select("order_id").distinct(), fail)
    assert Counter(table.read().collect()) == before and table.last_run() == 2
    published.bring_up_to(table, raw, 4)
    assert Counter(table.read().collect()) == Counter(order_products(current_versions(raw)).collect())


def test_running_totals_across_ranges(spark):
    """One group holds most rows, so it lies in several ranges."""
    rng = random.Random(2)
    rows = [(1 if rng.random() < 0.8 else rng.randint(2, 5), rng.randint(0, 50) or None, i, rng.randint(-9, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, t int, i int, amount int").repartition(6)
    ranges = []

    def save(cut):
        path = tempfile.mkdtemp(prefix="ranges-")
        cut.write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        ranges.append(saved.where("g = 1").selectExpr("shiftright(_id, 33) r").distinct().count())
        return saved

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.i: (r.n, r.total) for r in running_totals(df, "g", ["t", "i"], "amount", "n", "total", save).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, state = {}, {}
    for g, t, i, amount in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2])):
        n, total = state.get(g, (0, 0))
        want[i] = state[g] = n + 1, total + amount
    assert got == want and ranges[0] > 2


def test_named_tables_hold_both_runs(spark, data_dir):
    got = {r.model_name: (r.run1_rows, r.run2_rows) for r in current_jobs.named_table_build(spark, f"{data_dir}/sf0.001").collect()}
    assert len(got) == 12
    assert got["dq_order_consistency_header"] == got["dq_sales_consistency_header"] == (1, 2)
    assert got["tgt_sales"] == (got["int_sales_order"][0], sum(got["int_sales_order"]))
    # The same results as from the two-run load that keeps its tables in a store.
    assert got["fct_order_analytics"][1] == current_jobs.jobs.publish_order_fact(spark, f"{data_dir}/sf0.001").count()


def test_customer_master_adds_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw, masters = RawTables.load(spark, folder), current_jobs.customer_master(spark, folder).collect()
    now = current_versions(raw)
    assert sum(m.customer_ids for m in masters) == raw.customers.select("customer_id").distinct().count()
    assert sum(m.orders for m in masters) == now.orders.join(raw.customers, "customer_id", "left_semi").count()
    realized = order_products(now).where("revenue_impact_status = 'REVENUE_REALIZED'").agg({"line_amount": "sum"}).first()[0]
    assert sum(m.realized_amount for m in masters) == realized
    emails = [m.email_id.strip().lower() for m in masters if m.email_id]
    assert len(emails) == len(set(emails)) and any(m.customer_ids > 1 for m in masters)
