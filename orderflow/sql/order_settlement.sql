SELECT *, CAST(billed_amount - paid_amount AS DECIMAL(23,2)) AS balance,
  CASE sign(billed_amount - paid_amount) WHEN 0 THEN 'SETTLED' WHEN 1 THEN 'UNDERPAID' ELSE 'OVERPAID' END AS settlement_status
FROM settlement
