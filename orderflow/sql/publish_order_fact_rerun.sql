WITH b AS (SELECT count(*) AS n FROM pub_fact), k AS (SELECT count(*) AS n FROM fact WHERE fct_order_sk IS NULL)
SELECT CAST(b.n AS BIGINT) AS rows_before, CAST(b.n + k.n AS BIGINT) AS rows_after, CAST(0 AS BIGINT) AS keyed_changed,
  CAST(k.n AS BIGINT) AS null_key_rows_added FROM b, k
