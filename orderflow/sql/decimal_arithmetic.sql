SELECT item_id, amount, CAST(amount * 0.10 AS DECIMAL(16,4)) AS tax_exact, CAST(amount * 1.10 AS DECIMAL(16,4)) AS gross_exact,
  CAST(amount + amount * 0.10 AS DECIMAL(16,4)) AS amount_plus_tax
FROM raw_order_item_src
