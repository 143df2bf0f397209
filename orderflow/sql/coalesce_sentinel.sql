SELECT item_id, COALESCE(product_code, '_dbt_utils_surrogate_key_null_') AS product_code FROM raw_order_item_src
