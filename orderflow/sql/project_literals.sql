SELECT order_id, 'FCT_ORDER_ANALYTICS' AS target_table_nm, CAST(20250916001 AS BIGINT) AS etl_nr FROM raw_order_src
