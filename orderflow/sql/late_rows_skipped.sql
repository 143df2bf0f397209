SELECT 'raw_customer_src' AS table_name, customer_id AS row_id, etl_nr, updated_ts, (SELECT m FROM hw_customer) AS high_water_ts
FROM raw_customer_src WHERE etl_nr > 20241202001 AND updated_ts <= (SELECT m FROM hw_customer)
UNION ALL
SELECT 'raw_order_src', order_id, etl_nr, updated_ts, (SELECT m FROM hw_order)
FROM raw_order_src WHERE etl_nr > 20241202001 AND updated_ts <= (SELECT m FROM hw_order)
UNION ALL
SELECT 'raw_order_item_src', item_id, etl_nr, updated_ts, (SELECT m FROM hw_order_item)
FROM raw_order_item_src WHERE etl_nr > 20241202001 AND updated_ts <= (SELECT m FROM hw_order_item)
