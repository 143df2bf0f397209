SELECT item_id, md5(COALESCE(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
  COALESCE(product_code, '_dbt_utils_surrogate_key_null_') || '-' ||
  COALESCE(CAST(etl_nr AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS md5_hex FROM raw_order_item_src
