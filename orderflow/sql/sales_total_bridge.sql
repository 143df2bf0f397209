WITH lines AS (
  SELECT order_id, amount, (SELECT count(*) FROM stg_payment p WHERE p.order_id = i.order_id) AS paid,
    (SELECT count(*) FROM stg_order o JOIN stg_customer c USING (customer_id) WHERE o.order_id = i.order_id) AS versions
  FROM stg_order_item i),
steps AS (
  SELECT 1 AS step, 'CURRENT_LINES' AS step_name, sum(amount) AS total FROM cur_item
  UNION ALL SELECT 2, 'STAGED_LINES', sum(amount) FROM lines
  UNION ALL SELECT 3, 'KNOWN_ORDERS', sum(amount) FROM lines WHERE versions > 0
  UNION ALL SELECT 4, 'ORDER_VERSIONS', sum(amount * versions) FROM lines
  UNION ALL SELECT 5, 'PAID_ORDERS', sum(amount * versions) FROM lines WHERE paid > 0
  UNION ALL SELECT 6, 'PAYMENT_ROWS', sum(amount * versions * paid) FROM lines
  UNION ALL SELECT 7, 'EARLIER_RUNS', sum(total_amount) FROM tgt_sales)
SELECT step, step_name, CAST(coalesce(total, 0) AS DECIMAL(32,2)) AS total_amount,
  CAST(coalesce(total, 0) - coalesce(lag(total, 1, total) OVER (ORDER BY step), 0) AS DECIMAL(32,2)) AS change_amount
FROM steps
