WITH p AS (
  SELECT product_code, CAST(sum(line_item_amount) AS DECIMAL(22,2)) AS realized_amount, CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders
  FROM fact WHERE revenue_impact_status = 'REVENUE_REALIZED' AND product_code IS NOT NULL AND line_item_amount IS NOT NULL
  GROUP BY product_code),
r AS (SELECT CAST(row_number() OVER (ORDER BY realized_amount DESC, product_code ASC) AS INTEGER) AS rank, * FROM p)
SELECT rank, product_code, realized_amount, fact_rows, orders FROM r WHERE rank <= 20
