SELECT order_id, order_status, (SELECT count(*) FROM raw_order_item_src) AS total_items FROM raw_order_src
