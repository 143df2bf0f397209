SELECT CAST(count(*) AS BIGINT) AS item_rows FROM raw_order_item_src WHERE etl_nr = 20260202001
