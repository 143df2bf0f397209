SELECT item_id, amount, amount > 200 AS above_high, amount BETWEEN 50 AND 200 AS in_mid FROM raw_order_item_src
