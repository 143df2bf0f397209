SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts FROM raw_order_src
WHERE updated_ts > (SELECT max(updated_ts) FROM raw_order_src WHERE etl_nr <= 20241202001)
