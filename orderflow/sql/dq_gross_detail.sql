SELECT CAST(('0x' || substr(md5(COALESCE(CAST(f.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
         COALESCE(f.product_code, '_dbt_utils_surrogate_key_null_') || '-' || CAST(b.etl_nr AS VARCHAR)), 1, 15)) AS BIGINT) AS dq_detail_sk,
  CAST(('0x' || substr(md5(CAST(b.etl_nr AS VARCHAR) || '-FCT_ORDER_ANALYTICS'), 1, 15)) AS BIGINT) AS dq_header_sk,
  b.controlm_o_dt, f.fct_order_sk AS record_id, b.etl_nr, b.etl_recorded_gmts,
  CAST(f.gross_amount AS VARCHAR) AS src_failed_value_txt, 'GROSS_AMOUNT' AS src_failed_cde_txt,
  'ORDER_ID=' || CAST(f.order_id AS VARCHAR) || '|PROD=' || f.product_code AS key_cde_txt,
  CAST(f.line_item_amount + f.tax_amount AS VARCHAR) AS tgt_failed_value_txt, 'EXPECTED_GROSS_AMOUNT' AS tgt_failed_cde_txt
FROM pub_fact f, audit_batch b
WHERE ROUND(f.line_item_amount + f.tax_amount, 2) <> f.gross_amount
