SELECT payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts, min(etl_nr) AS etl_nr
FROM raw_payment_src
GROUP BY payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts
