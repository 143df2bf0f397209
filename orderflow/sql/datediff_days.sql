SELECT order_id, created_ts, updated_ts, CAST(date_diff('day', created_ts, updated_ts) AS BIGINT) AS days FROM raw_order_src
