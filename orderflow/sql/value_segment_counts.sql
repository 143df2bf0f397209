SELECT CASE WHEN amount > 200 THEN 'HIGH_VALUE' WHEN amount BETWEEN 50 AND 200 THEN 'MID_VALUE' ELSE 'LOW_VALUE' END AS order_value_segment,
  CAST(count(*) AS BIGINT) AS item_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_sum
FROM stg_order_item GROUP BY 1
