SELECT * FROM raw_order_src
