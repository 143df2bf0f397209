SELECT o.customer_id, o.order_id, c.customer_name, c.country_code
FROM raw_order_src o JOIN raw_customer_src c ON o.customer_id = c.customer_id
