SELECT payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts FROM raw_payment_src
UNION ALL
SELECT payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts FROM raw_payment_src
