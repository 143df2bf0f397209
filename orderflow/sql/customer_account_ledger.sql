WITH entries AS (
  SELECT o.customer_id, 'CHARGE' AS entry_type, o.created_ts AS entry_ts, order_id, CAST(NULL AS BIGINT) AS payment_id, s.billed_amount AS amount
  FROM cur_order o JOIN settlement s USING (order_id)
  UNION ALL SELECT o.customer_id, 'PAYMENT', p.payment_ts, order_id, p.payment_id, CAST(-p.payment_amount AS DECIMAL(22,2))
  FROM cur_payment p JOIN cur_order o USING (order_id) WHERE p.payment_status = 'COMPLETED')
SELECT customer_id, row_number() OVER w AS entry_no, entry_type, entry_ts, order_id, payment_id, amount,
  CAST(sum(amount) OVER w AS DECIMAL(32,2)) AS balance
FROM entries WHERE amount <> 0
WINDOW w AS (PARTITION BY customer_id ORDER BY entry_ts NULLS FIRST, entry_type, order_id, payment_id ROWS UNBOUNDED PRECEDING)
