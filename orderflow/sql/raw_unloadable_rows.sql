SELECT 'raw_customer_src' AS table_name, customer_id AS row_id, etl_nr,
  CASE WHEN customer_id IS NULL THEN 'NULL_KEY' ELSE 'NULL_UPDATED_TS' END AS reason
FROM raw_customer_src WHERE customer_id IS NULL OR updated_ts IS NULL
UNION ALL
SELECT 'raw_order_src', order_id, etl_nr, CASE WHEN order_id IS NULL THEN 'NULL_KEY' ELSE 'NULL_UPDATED_TS' END
FROM raw_order_src WHERE order_id IS NULL OR updated_ts IS NULL
UNION ALL
SELECT 'raw_order_item_src', item_id, etl_nr, CASE WHEN item_id IS NULL THEN 'NULL_KEY' ELSE 'NULL_UPDATED_TS' END
FROM raw_order_item_src WHERE item_id IS NULL OR updated_ts IS NULL
UNION ALL
SELECT 'raw_payment_src', payment_id, etl_nr, CASE WHEN payment_id IS NULL THEN 'NULL_KEY' ELSE 'NULL_UPDATED_TS' END
FROM raw_payment_src WHERE payment_id IS NULL OR updated_ts IS NULL
