WITH held AS (SELECT order_id, product_code FROM order_product WHERE product_code IS NOT NULL),
sizes AS (SELECT product_code, count(*) AS orders FROM held GROUP BY product_code),
pairs AS (SELECT a.product_code, b.product_code AS partner_code, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_code <> b.product_code GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY orders_together DESC, partner_code) AS place FROM pairs)
SELECT r.product_code, CAST(place AS INTEGER) AS partner_rank, partner_code, orders_together, orders_together / s.orders AS confidence,
  orders_together / s.orders / (t.orders / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM ranked r JOIN sizes s ON s.product_code = r.product_code JOIN sizes t ON t.product_code = r.partner_code WHERE place <= 10
