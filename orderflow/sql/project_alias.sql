SELECT order_id, created_ts AS order_created_ts, updated_ts AS order_updated_ts FROM raw_order_src
