WITH bought AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, line_amount, min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM order_product WHERE revenue_impact_status = 'REVENUE_REALIZED' AND order_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_customers FROM bought GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_customers) AS retention,
  CAST(coalesce(sum(line_amount), 0) AS DECIMAL(32,2)) AS realized_amount
FROM bought JOIN sizes USING (cohort) GROUP BY cohort, month
