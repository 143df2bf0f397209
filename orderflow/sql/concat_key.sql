SELECT order_id, product_code, CAST(order_id AS VARCHAR) || product_code AS fct_order_sk FROM raw_order_item_src
