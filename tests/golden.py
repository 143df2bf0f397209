"""Hand-made orders with known audit outcomes (all values made up for the tests).

Customer 1 is in the US, customer 2 in GB; customer 99 does not exist.
Order 1: US, 100.00, completed; fails the gross check (115% gross).
Order 2: four lines at the segment edges, no payment.
Order 3: 30.00 paid twice (two fact rows with one key; sales total 60.00).
Order 4: 80.00, failed then completed payment.
Order 5: cancelled, NULL amount.
Order 6: US, 0.16: both rates round to 0.18, so it passes.
Order 7: unknown customer, dropped by the inner joins.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)

CUSTOMERS = [
    (1, "Ann", "ann@example.com", "US", "ACTIVE", T0, T0),
    (2, "Bob", "bob@example.com", "GB", "ACTIVE", T0, T0),
]
CUSTOMER_SCHEMA = ("customer_id long, customer_name string, email_id string, country_code string, "
                   "customer_status string, created_ts timestamp_ntz, updated_ts timestamp_ntz")

ORDERS = [
    (1, 1, T0.date(), "DELIVERED", "WEB", T0, T0 + dt.timedelta(days=2)),
    (2, 2, T0.date(), "OPEN", "APP", T0, T0),
    (3, 2, T0.date(), "DELIVERED", "WEB", T0, T0 + dt.timedelta(days=1)),
    (4, 2, T0.date(), "DELIVERED", "STORE", T0, T0 + dt.timedelta(days=1)),
    (5, 2, T0.date(), "CANCELLED", "WEB", T0, T0 + dt.timedelta(days=1)),
    (6, 1, T0.date(), "DELIVERED", "WEB", T0, T0 + dt.timedelta(days=1)),
    (7, 99, T0.date(), "OPEN", "WEB", T0, T0),
]
ORDER_SCHEMA = ("order_id long, customer_id long, order_date date, order_status string, channel string, "
                "created_ts timestamp_ntz, updated_ts timestamp_ntz")

ITEMS = [
    (1, 101, "P1", 1, D("100.00"), D("100.00"), T0),
    (2, 201, "P1", 1, D("49.99"), D("49.99"), T0),
    (2, 202, "P2", 1, D("50.00"), D("50.00"), T0),
    (2, 203, "P3", 1, D("200.00"), D("200.00"), T0),
    (2, 204, "P4", 1, D("200.01"), D("200.01"), T0),
    (3, 301, "P1", 1, D("30.00"), D("30.00"), T0),
    (4, 401, "P1", 1, D("80.00"), D("80.00"), T0),
    (5, 501, "P1", 1, None, None, T0),
    (6, 601, "P1", 1, D("0.16"), D("0.16"), T0),
    (7, 701, "P1", 1, D("10.00"), D("10.00"), T0),
]
ITEM_SCHEMA = ("order_id long, item_id long, product_code string, quantity int, unit_price decimal(10,2), "
               "amount decimal(12,2), updated_ts timestamp_ntz")

PAY = T0 + dt.timedelta(minutes=5)
PAYMENTS = [
    (11, 1, "CARD", "COMPLETED", D("115.00"), PAY, PAY),
    (31, 3, "CARD", "COMPLETED", D("33.00"), PAY, PAY),
    (32, 3, "CARD", "COMPLETED", D("33.00"), PAY, PAY),
    (41, 4, "CARD", "FAILED", D("88.00"), PAY, PAY),
    (42, 4, "WALLET", "COMPLETED", D("88.00"), PAY, PAY),
    (51, 5, "CARD", "COMPLETED", D("1.00"), PAY, PAY),
    (61, 6, "CARD", "COMPLETED", D("0.18"), PAY, PAY),
    (71, 7, "CARD", "COMPLETED", D("11.00"), PAY, PAY),
]
PAYMENT_SCHEMA = ("payment_id long, order_id long, payment_mode string, payment_status string, "
                  "payment_amount decimal(12,2), payment_ts timestamp_ntz, updated_ts timestamp_ntz")


def frames(spark):
    return (
        spark.createDataFrame(ORDERS, ORDER_SCHEMA),
        spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA),
        spark.createDataFrame(ITEMS, ITEM_SCHEMA),
        spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA),
    )
