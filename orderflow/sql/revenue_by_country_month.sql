SELECT country_code, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(sum(gross_amount) AS DECIMAL(24,2)) AS gross_amount
FROM fact WHERE revenue_impact_status = 'REVENUE_REALIZED' GROUP BY 1, 2
