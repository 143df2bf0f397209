SELECT order_id, payment_status, CAST(count(*) AS BIGINT) AS payment_rows, CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_payments
FROM stg_payment GROUP BY order_id, payment_status HAVING count(*) > 1
