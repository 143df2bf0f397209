WITH e AS (SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts
           FROM raw_order_src WHERE etl_nr <= 20241202001),
b AS (SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts
      FROM raw_order_src WHERE NOT (etl_nr <= 20241202001))
SELECT * FROM e WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM b WHERE order_id IS NOT NULL)
UNION ALL SELECT * FROM b
