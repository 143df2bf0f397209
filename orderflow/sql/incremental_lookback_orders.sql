WITH cand AS (
  SELECT order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts FROM raw_order_src
  WHERE (SELECT n FROM hw_order) = 0 OR updated_ts > (SELECT m FROM hw_order) - INTERVAL 7 DAY)
SELECT * FROM r1_order WHERE order_id NOT IN (SELECT order_id FROM cand)
UNION ALL SELECT * FROM cand
