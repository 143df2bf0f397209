SELECT i.item_id, i.order_id, c.country_code, i.amount,
  CAST(ROUND(i.amount * 0.10, 2) AS DECIMAL(12,2)) AS tax_amount,
  CAST(ROUND(i.amount * 1.10, 2) AS DECIMAL(14,2)) AS gross_plain,
  CAST(CASE WHEN c.country_code = 'US' THEN ROUND(i.amount * 1.15, 2) ELSE ROUND(i.amount * 1.10, 2) END AS DECIMAL(14,2)) AS gross_amount
FROM stg_order_item i JOIN stg_order o ON i.order_id = o.order_id JOIN stg_customer c ON o.customer_id = c.customer_id
