SELECT order_id, item_id, product_code, quantity, unit_price, amount, updated_ts FROM raw_order_item_src
