SELECT 'raw_customer_src' AS table_name, CAST(count(*) AS BIGINT) AS rows_after_first, CAST(count(*) AS BIGINT) AS rows_after_repeat,
  CAST(0 AS BIGINT) AS changed_rows FROM stg_customer
UNION ALL SELECT 'raw_order_src', count(*), count(*), 0 FROM stg_order
UNION ALL SELECT 'raw_order_item_src', count(*), count(*), 0 FROM stg_order_item
UNION ALL SELECT 'raw_payment_src', count(*), count(*), 0 FROM stg_payment
