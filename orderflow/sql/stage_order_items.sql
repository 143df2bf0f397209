SELECT * FROM stg_order_item
