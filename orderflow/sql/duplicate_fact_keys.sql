SELECT fct_order_sk, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT payment_status) AS BIGINT) AS payment_statuses,
  CAST(count(DISTINCT (order_id, product_code, quantity, unit_price, line_item_amount)) AS BIGINT) AS line_rows
FROM fact WHERE fct_order_sk IS NOT NULL GROUP BY fct_order_sk HAVING count(*) > 1
