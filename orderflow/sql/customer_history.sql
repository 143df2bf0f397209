WITH one AS (
  SELECT * FROM raw_customer_src WHERE updated_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, updated_ts ORDER BY etl_nr DESC,
    customer_name DESC NULLS LAST, email_id DESC NULLS LAST, country_code DESC NULLS LAST, customer_status DESC NULLS LAST, created_ts DESC) = 1),
joined AS (
  SELECT *, row_number() OVER w AS place,
    customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w AND email_id IS NOT DISTINCT FROM lag(email_id) OVER w
    AND country_code IS NOT DISTINCT FROM lag(country_code) OVER w AND customer_status IS NOT DISTINCT FROM lag(customer_status) OVER w AS same
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY updated_ts)),
periods AS (SELECT * FROM joined WHERE place = 1 OR NOT same)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT customer_id, customer_name, email_id, country_code, customer_status, updated_ts AS valid_from,
    (SELECT min(updated_ts) FROM periods n WHERE n.customer_id = p.customer_id AND n.updated_ts > p.updated_ts) AS valid_to
  FROM periods p)
