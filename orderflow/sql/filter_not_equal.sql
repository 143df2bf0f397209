SELECT item_id, quantity, unit_price, amount FROM raw_order_item_src WHERE amount <> quantity * unit_price
