SELECT DISTINCT 'raw_order_src' AS table_name, order_id AS row_id, 'customer_id' AS missing_column, customer_id AS missing_id
FROM raw_order_src WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customer_src WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'raw_order_item_src', item_id, 'order_id', order_id
FROM raw_order_item_src WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_order_src WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'raw_payment_src', payment_id, 'order_id', order_id
FROM raw_payment_src WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_order_src WHERE order_id IS NOT NULL)
