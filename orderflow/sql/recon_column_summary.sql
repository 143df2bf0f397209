WITH src AS (
  SELECT order_id, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes,
    processing_days, product_code, quantity, unit_price, line_item_amount, tax_amount,
    CAST(ROUND(line_item_amount * 1.10, 2) AS DECIMAL(14,2)) AS gross_amount,
    order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status
  FROM fact),
signed AS (SELECT order_id, product_code, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes, processing_days, quantity, unit_price, line_item_amount, tax_amount, gross_amount, order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status, 1 AS sgn FROM src UNION ALL SELECT order_id, product_code, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes, processing_days, quantity, unit_price, line_item_amount, tax_amount, gross_amount, order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status, -1 AS sgn FROM pub_fact),
net AS (SELECT order_id, product_code, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes, processing_days, quantity, unit_price, line_item_amount, tax_amount, gross_amount, order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status, sum(sgn) AS n FROM signed GROUP BY order_id, product_code, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes, processing_days, quantity, unit_price, line_item_amount, tax_amount, gross_amount, order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status HAVING sum(sgn) <> 0),
copies AS (SELECT order_id, product_code, customer_id, customer_name, country_code, order_date, order_created_ts, payment_ts, pay_latency_minutes, processing_days, quantity, unit_price, line_item_amount, tax_amount, gross_amount, order_status, channel, payment_mode, payment_status, order_value_segment, revenue_impact_status, CASE WHEN n > 0 THEN 'S' ELSE 'T' END AS side FROM net, range(CAST(abs(n) AS BIGINT)) r(i)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_code, side ORDER BY customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, country_code ASC NULLS FIRST, order_date ASC NULLS FIRST, order_created_ts ASC NULLS FIRST, payment_ts ASC NULLS FIRST, pay_latency_minutes ASC NULLS FIRST, processing_days ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, line_item_amount ASC NULLS FIRST, tax_amount ASC NULLS FIRST, gross_amount ASC NULLS FIRST, order_status ASC NULLS FIRST, channel ASC NULLS FIRST, payment_mode ASC NULLS FIRST, payment_status ASC NULLS FIRST, order_value_segment ASC NULLS FIRST, revenue_impact_status ASC NULLS FIRST) AS rn FROM copies),
s AS (SELECT order_id AS s_order_id, product_code AS s_product_code, customer_id AS s_customer_id, customer_name AS s_customer_name, country_code AS s_country_code, order_date AS s_order_date, order_created_ts AS s_order_created_ts, payment_ts AS s_payment_ts, pay_latency_minutes AS s_pay_latency_minutes, processing_days AS s_processing_days, quantity AS s_quantity, unit_price AS s_unit_price, line_item_amount AS s_line_item_amount, tax_amount AS s_tax_amount, gross_amount AS s_gross_amount, order_status AS s_order_status, channel AS s_channel, payment_mode AS s_payment_mode, payment_status AS s_payment_status, order_value_segment AS s_order_value_segment, revenue_impact_status AS s_revenue_impact_status, rn AS s_rn FROM numbered WHERE side = 'S'),
t AS (SELECT order_id AS t_order_id, product_code AS t_product_code, customer_id AS t_customer_id, customer_name AS t_customer_name, country_code AS t_country_code, order_date AS t_order_date, order_created_ts AS t_order_created_ts, payment_ts AS t_payment_ts, pay_latency_minutes AS t_pay_latency_minutes, processing_days AS t_processing_days, quantity AS t_quantity, unit_price AS t_unit_price, line_item_amount AS t_line_item_amount, tax_amount AS t_tax_amount, gross_amount AS t_gross_amount, order_status AS t_order_status, channel AS t_channel, payment_mode AS t_payment_mode, payment_status AS t_payment_status, order_value_segment AS t_order_value_segment, revenue_impact_status AS t_revenue_impact_status, rn AS t_rn FROM numbered WHERE side = 'T'),
pairs AS (SELECT * FROM s FULL OUTER JOIN t ON s_order_id IS NOT DISTINCT FROM t_order_id
          AND s_product_code IS NOT DISTINCT FROM t_product_code AND s_rn = t_rn),
diffs AS (
SELECT s_order_id AS order_id, s_product_code AS product_code, 'MISSING_IN_TARGET' AS status, CAST(NULL AS VARCHAR) AS column_name,
  CAST(NULL AS VARCHAR) AS source_value, CAST(NULL AS VARCHAR) AS target_value FROM pairs WHERE t_rn IS NULL
UNION ALL
SELECT t_order_id, t_product_code, 'MISSING_IN_SOURCE', NULL, NULL, NULL FROM pairs WHERE s_rn IS NULL
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'customer_id' AS column_name, CAST(s_customer_id AS VARCHAR) AS source_value, CAST(t_customer_id AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_customer_id IS DISTINCT FROM t_customer_id
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'customer_name' AS column_name, CAST(s_customer_name AS VARCHAR) AS source_value, CAST(t_customer_name AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_customer_name IS DISTINCT FROM t_customer_name
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'country_code' AS column_name, CAST(s_country_code AS VARCHAR) AS source_value, CAST(t_country_code AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_country_code IS DISTINCT FROM t_country_code
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'order_date' AS column_name, CAST(s_order_date AS VARCHAR) AS source_value, CAST(t_order_date AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_order_date IS DISTINCT FROM t_order_date
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'order_created_ts' AS column_name, CAST(s_order_created_ts AS VARCHAR) AS source_value, CAST(t_order_created_ts AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_order_created_ts IS DISTINCT FROM t_order_created_ts
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'payment_ts' AS column_name, CAST(s_payment_ts AS VARCHAR) AS source_value, CAST(t_payment_ts AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_payment_ts IS DISTINCT FROM t_payment_ts
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'pay_latency_minutes' AS column_name, CAST(s_pay_latency_minutes AS VARCHAR) AS source_value, CAST(t_pay_latency_minutes AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_pay_latency_minutes IS DISTINCT FROM t_pay_latency_minutes
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'processing_days' AS column_name, CAST(s_processing_days AS VARCHAR) AS source_value, CAST(t_processing_days AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_processing_days IS DISTINCT FROM t_processing_days
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'quantity' AS column_name, CAST(s_quantity AS VARCHAR) AS source_value, CAST(t_quantity AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_quantity IS DISTINCT FROM t_quantity
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'unit_price' AS column_name, CAST(s_unit_price AS VARCHAR) AS source_value, CAST(t_unit_price AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_unit_price IS DISTINCT FROM t_unit_price
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'line_item_amount' AS column_name, CAST(s_line_item_amount AS VARCHAR) AS source_value, CAST(t_line_item_amount AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_line_item_amount IS DISTINCT FROM t_line_item_amount
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'tax_amount' AS column_name, CAST(s_tax_amount AS VARCHAR) AS source_value, CAST(t_tax_amount AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_tax_amount IS DISTINCT FROM t_tax_amount
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'gross_amount' AS column_name, CAST(s_gross_amount AS VARCHAR) AS source_value, CAST(t_gross_amount AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_gross_amount IS DISTINCT FROM t_gross_amount
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'order_status' AS column_name, CAST(s_order_status AS VARCHAR) AS source_value, CAST(t_order_status AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_order_status IS DISTINCT FROM t_order_status
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'channel' AS column_name, CAST(s_channel AS VARCHAR) AS source_value, CAST(t_channel AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_channel IS DISTINCT FROM t_channel
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'payment_mode' AS column_name, CAST(s_payment_mode AS VARCHAR) AS source_value, CAST(t_payment_mode AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_payment_mode IS DISTINCT FROM t_payment_mode
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'payment_status' AS column_name, CAST(s_payment_status AS VARCHAR) AS source_value, CAST(t_payment_status AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_payment_status IS DISTINCT FROM t_payment_status
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'order_value_segment' AS column_name, CAST(s_order_value_segment AS VARCHAR) AS source_value, CAST(t_order_value_segment AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_order_value_segment IS DISTINCT FROM t_order_value_segment
UNION ALL
SELECT coalesce(s_order_id, t_order_id) AS order_id, coalesce(s_product_code, t_product_code) AS product_code, 'VALUE_MISMATCH' AS status, 'revenue_impact_status' AS column_name, CAST(s_revenue_impact_status AS VARCHAR) AS source_value, CAST(t_revenue_impact_status AS VARCHAR) AS target_value FROM pairs WHERE s_rn IS NOT NULL AND t_rn IS NOT NULL AND s_revenue_impact_status IS DISTINCT FROM t_revenue_impact_status)
SELECT status, column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (order_id, product_code)) AS BIGINT) AS keys FROM diffs GROUP BY status, column_name
