SELECT item_id, CAST(ROUND(amount * 0.10, 2) AS DECIMAL(12,2)) AS tax_amount,
  CAST(ROUND(amount * 1.10, 2) AS DECIMAL(14,2)) AS gross_110, CAST(ROUND(amount * 1.15, 2) AS DECIMAL(14,2)) AS gross_115
FROM raw_order_item_src
