WITH f AS (SELECT CAST(count(*) FILTER (WHERE ROUND(line_item_amount + tax_amount, 2) <> gross_amount) AS BIGINT) AS n FROM pub_fact)
SELECT CAST(20260202001 AS BIGINT) AS etl_nr, CAST(1 AS BIGINT) AS header_rows, f.n AS detail_rows, f.n AS failed_cnt FROM f
