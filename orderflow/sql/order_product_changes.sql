WITH seen_item AS (
  SELECT b.etl_nr AS b, r.* FROM etl_batches b JOIN raw_order_item_src r ON r.etl_nr <= b.etl_nr
  QUALIFY row_number() OVER (PARTITION BY b.etl_nr, item_id ORDER BY updated_ts DESC NULLS LAST, r.etl_nr DESC, order_id DESC,
    product_code DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, amount DESC NULLS LAST) = 1),
seen_order AS (
  SELECT b.etl_nr AS b, r.* FROM etl_batches b JOIN raw_order_src r ON r.etl_nr <= b.etl_nr
  QUALIFY row_number() OVER (PARTITION BY b.etl_nr, order_id ORDER BY updated_ts DESC NULLS LAST, r.etl_nr DESC, order_status DESC NULLS LAST,
    channel DESC NULLS LAST, customer_id DESC, order_date DESC NULLS LAST, created_ts DESC NULLS LAST) = 1),
seen_customer AS (
  SELECT b.etl_nr AS b, r.* FROM etl_batches b JOIN raw_customer_src r ON r.etl_nr <= b.etl_nr
  QUALIFY row_number() OVER (PARTITION BY b.etl_nr, customer_id ORDER BY updated_ts DESC NULLS LAST, r.etl_nr DESC, customer_name DESC NULLS LAST,
    email_id DESC NULLS LAST, country_code DESC NULLS LAST, customer_status DESC NULLS LAST, created_ts DESC) = 1),
seen_payment AS (
  SELECT b.etl_nr AS b, r.* FROM etl_batches b JOIN raw_payment_src r ON r.etl_nr <= b.etl_nr
  QUALIFY row_number() OVER (PARTITION BY b.etl_nr, payment_id ORDER BY updated_ts DESC NULLS LAST, r.etl_nr DESC, payment_status DESC NULLS LAST,
    payment_mode DESC NULLS LAST, payment_amount DESC NULLS LAST, payment_ts DESC NULLS LAST, order_id DESC) = 1),
paid AS (SELECT * FROM seen_payment QUALIFY row_number() OVER (PARTITION BY b, order_id ORDER BY payment_ts DESC NULLS LAST, payment_id DESC) = 1),
t AS (
  SELECT b, order_id, product_code, any_value(o.customer_id) AS customer_id, max(c.country_code) AS country_code, max(o.order_date) AS order_date,
    max(o.order_status) AS order_status, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(22,2)) AS line_amount,
    max(p.payment_status) AS payment_status, CASE WHEN max(o.order_status) = 'CANCELLED' OR max(p.payment_status) = 'FAILED' THEN 'REVENUE_LOST'
      WHEN max(p.payment_status) = 'COMPLETED' THEN 'REVENUE_REALIZED' ELSE 'REVENUE_PENDING' END AS revenue_impact_status
  FROM seen_item i JOIN seen_order o USING (b, order_id) JOIN seen_customer c USING (b, customer_id) LEFT JOIN paid p USING (b, order_id)
  GROUP BY b, order_id, product_code),
runs AS (SELECT etl_nr AS b, lag(etl_nr) OVER (ORDER BY etl_nr) AS before FROM etl_batches),
was AS (SELECT runs.b AS next, t.* FROM t JOIN runs ON runs.before = t.b)
SELECT coalesce(t.b, next) AS etl_nr, coalesce(t.order_id, was.order_id) AS order_id, coalesce(t.product_code, was.product_code) AS product_code,
  CASE WHEN was.order_id IS NULL THEN 'INSERT' WHEN t.order_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
  t.customer_id, t.country_code, t.order_date, t.order_status, t.quantity, t.line_amount, t.payment_status, t.revenue_impact_status
FROM t FULL JOIN was ON t.b = next AND t.order_id = was.order_id AND t.product_code IS NOT DISTINCT FROM was.product_code
WHERE (t.order_id, t.customer_id, t.country_code, t.order_date, t.order_status, t.quantity, t.line_amount, t.payment_status)
  IS DISTINCT FROM (was.order_id, was.customer_id, was.country_code, was.order_date, was.order_status, was.quantity, was.line_amount, was.payment_status)
