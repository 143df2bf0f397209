WITH k AS (SELECT item_id, md5(COALESCE(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
  COALESCE(product_code, '_dbt_utils_surrogate_key_null_') || '-' ||
  COALESCE(CAST(etl_nr AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS h FROM raw_order_item_src)
SELECT item_id, CAST(('0x' || substr(h, 1, 15)) AS BIGINT) AS dq_detail_sk, CAST(('0x' || substr(h, 1, 15)) AS BIGINT) AS same_key FROM k
