WITH d AS (SELECT DISTINCT fct_order_sk, order_id, product_code FROM fact WHERE fct_order_sk IS NOT NULL),
c AS (SELECT *, CAST(count(*) OVER (PARTITION BY fct_order_sk) AS BIGINT) AS pairs FROM d)
SELECT fct_order_sk, order_id, product_code, pairs FROM c WHERE pairs > 1
