WITH b AS (SELECT etl_nr, lag(extract_upto_ts) OVER (ORDER BY etl_nr) AS prev_upto FROM etl_batches),
t AS (
  SELECT 'raw_customer_src' AS table_name, r.etl_nr, r.updated_ts, b.prev_upto FROM raw_customer_src r JOIN b USING (etl_nr)
  UNION ALL SELECT 'raw_order_src', r.etl_nr, r.updated_ts, b.prev_upto FROM raw_order_src r JOIN b USING (etl_nr)
  UNION ALL SELECT 'raw_order_item_src', r.etl_nr, r.updated_ts, b.prev_upto FROM raw_order_item_src r JOIN b USING (etl_nr)
  UNION ALL SELECT 'raw_payment_src', r.etl_nr, r.updated_ts, b.prev_upto FROM raw_payment_src r JOIN b USING (etl_nr)),
d AS (SELECT table_name, etl_nr, count(*) AS delivered_rows, count(*) FILTER (WHERE updated_ts < prev_upto) AS late_rows,
        count(*) FILTER (WHERE updated_ts IS NULL) AS null_ts_rows FROM t GROUP BY 1, 2),
f AS (
  SELECT 'raw_customer_src' AS table_name, first_nr AS etl_nr, count(*) AS new_rows FROM (
    SELECT min(etl_nr) AS first_nr FROM raw_customer_src
    GROUP BY customer_id, customer_name, email_id, country_code, customer_status, created_ts, updated_ts) GROUP BY 1, 2
  UNION ALL SELECT 'raw_order_src', first_nr, count(*) FROM (
    SELECT min(etl_nr) AS first_nr FROM raw_order_src
    GROUP BY order_id, customer_id, order_date, order_status, channel, created_ts, updated_ts) GROUP BY 1, 2
  UNION ALL SELECT 'raw_order_item_src', first_nr, count(*) FROM (
    SELECT min(etl_nr) AS first_nr FROM raw_order_item_src
    GROUP BY order_id, item_id, product_code, quantity, unit_price, amount, updated_ts) GROUP BY 1, 2
  UNION ALL SELECT 'raw_payment_src', first_nr, count(*) FROM (
    SELECT min(etl_nr) AS first_nr FROM raw_payment_src
    GROUP BY payment_id, order_id, payment_mode, payment_status, payment_amount, payment_ts, updated_ts) GROUP BY 1, 2),
g AS (SELECT e.etl_nr, n.table_name FROM etl_batches e,
      (VALUES ('raw_customer_src'), ('raw_order_src'), ('raw_order_item_src'), ('raw_payment_src')) n(table_name))
SELECT g.etl_nr, g.table_name, CAST(coalesce(d.delivered_rows, 0) AS BIGINT) AS delivered_rows,
  CAST(coalesce(d.late_rows, 0) AS BIGINT) AS late_rows, CAST(coalesce(d.null_ts_rows, 0) AS BIGINT) AS null_ts_rows,
  CAST(coalesce(d.delivered_rows, 0) - coalesce(f.new_rows, 0) AS BIGINT) AS repeat_rows
FROM g LEFT JOIN d USING (table_name, etl_nr) LEFT JOIN f USING (table_name, etl_nr)
