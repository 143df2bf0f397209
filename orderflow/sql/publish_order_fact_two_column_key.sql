SELECT * FROM fact1 f1 WHERE NOT EXISTS (
  SELECT 1 FROM fact f2 WHERE f2.order_id = f1.order_id AND f2.product_code = f1.product_code)
UNION ALL SELECT * FROM fact
