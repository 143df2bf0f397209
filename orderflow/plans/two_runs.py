"""The two-run load: a first build, then an incremental run over all rows.

Run 1 loads the deliveries up to one batch into empty targets; run 2 offers
every delivered row.  Each step writes its table and later steps read it
back, so results of one run never depend on lazily re-reading another.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from orderflow.operators import marts
from orderflow.plans.staging import STAGED, StageOutcome, stage_all, stage_table
from orderflow.sources.raw import RawTables
from orderflow.sources.store import TableStore


class TwoRunLoad:
    """Staged tables, fact and publications after run 1 and run 2.

    Every step is computed on first use and remembered, so several reports
    over one load share its writes.
    """

    def __init__(self, store: TableStore, raw: RawTables, first_upto: int):
        self.store = store
        self.raw = raw
        self.first_upto = first_upto
        self._stages: dict[tuple[str, int], StageOutcome] = {}
        self._facts: dict[int, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}
        self._hot: dict[int, list] = {}
        self._stage_lock = threading.RLock()
        self._fact_locks = {1: threading.Lock(), 2: threading.Lock()}

    def upto(self, run: int) -> int | None:
        return self.first_upto if run == 1 else None

    def since(self, run: int) -> int | None:
        return None if run == 1 else self.first_upto

    def stage(self, raw_name: str, run: int) -> StageOutcome:
        with self._stage_lock:
            if (raw_name, run) not in self._stages:
                if run > 1:
                    self.stage(raw_name, run - 1)
                self._stages[(raw_name, run)] = stage_table(self.store, self.raw, raw_name, run, self.upto(run), self.since(run))
            return self._stages[(raw_name, run)]

    def staged(self, raw_name: str, run: int = 2) -> DataFrame:
        return self.stage(raw_name, run).stored

    def staged_all(self, run: int = 2) -> dict[str, DataFrame]:
        """All four staged tables after ``run``; missing loads run concurrently."""
        with self._stage_lock:
            for r in range(1, run + 1):
                todo = [n for n in STAGED if (n, r) not in self._stages]
                if todo:
                    loads = stage_all(self.store, self.raw, r, self.upto(r), self.since(r), todo)
                    self._stages.update({(n, r): o for n, o in loads.items()})
            return {name: self.staged(name, run) for name in STAGED}

    def in_parallel(self, *steps):
        """Run independent steps as concurrent Spark jobs once both runs are
        staged (staging itself stays in run order)."""
        self.staged_all(2)
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            return [f.result() for f in [pool.submit(step) for step in steps]]

    def _marts_inputs(self, run: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        s = self.staged_all(run)
        return s["raw_order_src"], s["raw_customer_src"], s["raw_order_item_src"], s["raw_payment_src"]

    def hot_customers(self, run: int = 2) -> list:
        with self._stage_lock:
            if run not in self._hot:
                self._hot[run] = marts.hot_customers(self.staged("raw_order_src", run))
            return self._hot[run]

    def fact(self, run: int = 2) -> DataFrame:
        """order_line_fact rebuilt in full from the run's staged tables."""
        with self._fact_locks[run]:
            if run not in self._facts:
                o, c, i, p = self._marts_inputs(run)
                fact = marts.order_line_fact(o, c, i, p, hot_customers=self.hot_customers(run))
                self._facts[run] = self.store.write(f"int_fct_order_run{run}", fact)
            return self._facts[run]

    def source_extract(self) -> DataFrame:
        """The independent recomputation: the fact with 110% gross everywhere
        and no key, from run 2's staged tables."""
        o, c, i, p = self._marts_inputs(2)
        return marts.order_line_fact(o, c, i, p, overrides={}, with_key=False, hot_customers=self.hot_customers(2))

    def rollup(self, run: int = 2, dedupe_payments: bool = False) -> DataFrame:
        o, c, i, p = self._marts_inputs(run)
        return marts.sales_rollup(o, c, i, p, dedupe_payments=dedupe_payments, hot_customers=self.hot_customers(run))

    def publish_fact(self, keys: list[str] | None = None, table: str = "fct_order_analytics",
                     run: int = 2) -> DataFrame:
        """Published fact after ``run``: run 1's fact stored whole, then run
        2's rebuild upserted on ``keys`` (default the fact key)."""
        keys = keys or ["fct_order_sk"]
        first = f"{table}:run1"
        if first not in self._cache:
            self.in_parallel(lambda: self.fact(1), lambda: self.fact(2) if run == 2 else None)
            self._cache[first] = self.store.link(table, ["int_fct_order_run1"])
        if run == 1:
            return self._cache[first]
        name = f"{table}:{','.join(keys)}"
        if name not in self._cache:
            self._cache[name] = self.republish_fact(keys, table)
        return self._cache[name]

    def republish_fact(self, keys: list[str] | None = None, table: str = "fct_order_analytics") -> DataFrame:
        """Run 2's upsert of the fact into the published table: the stored
        rows it keeps are written, and the rebuilt fact's files are linked
        rather than copied."""
        keys = keys or ["fct_order_sk"]
        kept = marts.kept_by_key(self.store.read(table), self.fact(2), keys, lambda rows: self.store.write(f"{table}_absent_keys", rows))
        return self.store.link(table, ["int_fct_order_run2"], new_rows=kept)

    def publish_sales(self, mode: str = "append", table: str = "tgt_sales") -> DataFrame:
        """Published sales after run 2, appended (``append``) or replaced per
        order (``upsert``) on each run."""
        name = f"{table}:{mode}"
        if name not in self._cache:
            self.hot_customers(1), self.hot_customers(2)
            if mode == "append":
                runs = [f"int_sales_order_run{run}" for run in (1, 2)]
                self.in_parallel(lambda: self.store.write(runs[0], self.rollup(1)),
                                 lambda: self.store.write(runs[1], self.rollup(2)))
                out = self.store.link(table, runs)
            elif mode == "upsert":
                self.store.write(table, self.rollup(1))
                out = self.republish_sales(table)
            else:
                raise ValueError(f"unknown publish mode {mode!r}")
            self._cache[name] = out
        return self._cache[name]

    def republish_sales(self, table: str = "tgt_sales") -> DataFrame:
        """Run 2's upsert of the rollup into the published sales, per order.  The rollup is
        stored once, so that finding the orders it replaces does not compute it again."""
        rebuilt = self.store.write("int_sales_order_run2", self.rollup(2))
        kept = marts.kept_by_key(self.store.read(table), rebuilt, ["order_id"], lambda rows: self.store.write(f"{table}_absent_keys", rows))
        return self.store.link(table, ["int_sales_order_run2"], new_rows=kept)
