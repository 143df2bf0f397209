SELECT item_id, 'ORDER_ID=' || CAST(order_id AS VARCHAR) || '|PROD=' || product_code AS key_cde_txt FROM raw_order_item_src
