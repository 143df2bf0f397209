SELECT max(updated_ts) AS max_updated_ts FROM raw_order_src
