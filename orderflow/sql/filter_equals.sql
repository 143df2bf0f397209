SELECT * FROM raw_order_src WHERE etl_nr = 20260202001
