"""The order fact and the sales rollup, worked out row by row in plain Python."""

from __future__ import annotations

import functools
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pyarrow as pa

CENT = Decimal("0.01")
RAW = ("etl_batches", "raw_customer_src", "raw_order_src", "raw_order_item_src", "raw_payment_src")
MONEY, TIME = pa.decimal128(14, 2), pa.timestamp("us")
FACT = pa.schema([
    ("order_id", pa.int64()), ("customer_id", pa.int64()), ("customer_name", pa.string()), ("country_code", pa.string()),
    ("order_date", pa.date32()), ("order_created_ts", TIME), ("payment_ts", TIME), ("pay_latency_minutes", pa.int64()),
    ("processing_days", pa.int64()), ("product_code", pa.string()), ("quantity", pa.int32()),
    ("unit_price", pa.decimal128(10, 2)), ("line_item_amount", pa.decimal128(12, 2)), ("tax_amount", pa.decimal128(12, 2)),
    ("gross_amount", MONEY), ("order_status", pa.string()), ("channel", pa.string()), ("payment_mode", pa.string()),
    ("payment_status", pa.string()), ("order_value_segment", pa.string()), ("revenue_impact_status", pa.string()),
    ("fct_order_sk", pa.string())])
ROLLUP = pa.schema([
    ("order_id", pa.int64()), ("customer_id", pa.int64()), ("customer_name", pa.string()), ("country_code", pa.string()),
    ("total_qty", pa.int64()), ("total_amount", pa.decimal128(22, 2)), ("payment_status", pa.string())])


def _by(rows: list[dict], key: str) -> dict:
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def _share(amount, rate: str):
    return None if amount is None else (amount * Decimal(rate)).quantize(CENT, ROUND_HALF_UP)


def _boundaries(start, end, unit: str):
    """How many minute or day changes lie between two times."""
    if start is None or end is None:
        return None
    if unit == "day":
        return (end.date() - start.date()).days
    whole = [t.replace(second=0, microsecond=0) for t in (start, end)]
    return int((whole[1] - whole[0]).total_seconds() // 60)


def _segment(amount) -> str:
    if amount is None or amount < 50:
        return "LOW_VALUE"
    return "HIGH_VALUE" if amount > 200 else "MID_VALUE"


def _impact(order_status, payment_status) -> str:
    if order_status == "CANCELLED" or payment_status == "FAILED":
        return "REVENUE_LOST"
    return "REVENUE_REALIZED" if payment_status == "COMPLETED" else "REVENUE_PENDING"


def _marts(orders, customers, items, payments) -> tuple[pa.Table, pa.Table]:
    people, lines, paid = _by(customers, "customer_id"), _by(items, "order_id"), _by(payments, "order_id")
    unpaid = [dict.fromkeys(("payment_ts", "payment_mode", "payment_status"))]
    fact, totals = [], {}
    for o in orders:
        for c in people.get(o["customer_id"], []):
            who = (o["order_id"], c["customer_id"], c["customer_name"], c["country_code"])
            for i in lines.get(o["order_id"], []):
                amount, code = i["amount"], i["product_code"]
                for p in paid.get(o["order_id"], unpaid):
                    fact.append((
                        *who, o["order_date"], o["created_ts"], p["payment_ts"],
                        _boundaries(o["created_ts"], p["payment_ts"], "minute"), _boundaries(o["created_ts"], o["updated_ts"], "day"),
                        code, i["quantity"], i["unit_price"], amount, _share(amount, "0.10"),
                        _share(amount, "1.15" if c["country_code"] == "US" else "1.10"), o["order_status"], o["channel"],
                        p["payment_mode"], p["payment_status"], _segment(amount), _impact(o["order_status"], p["payment_status"]),
                        None if code is None else f"{o['order_id']}{code}"))
                    if p is not unpaid[0]:
                        total = totals.setdefault((*who, p["payment_status"]), [None, None])
                        for k, value in enumerate((i["quantity"], amount)):
                            if value is not None:
                                total[k] = value + (total[k] or 0)
    rollup = [(*key[:4], *total, key[4]) for key, total in totals.items()]
    table = lambda rows, schema: pa.table(
        [pa.array(v, f.type) for v, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)
    return table(fact, FACT), table(rollup, ROLLUP)
