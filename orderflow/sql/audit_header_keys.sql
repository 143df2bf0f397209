SELECT b.etl_nr, t.target_table_nm, CAST(b.etl_nr AS VARCHAR) || '-' || t.target_table_nm AS key_text,
  md5(CAST(b.etl_nr AS VARCHAR) || '-' || t.target_table_nm) AS md5_hex,
  CAST(('0x' || substr(md5(CAST(b.etl_nr AS VARCHAR) || '-' || t.target_table_nm), 1, 15)) AS BIGINT) AS dq_header_sk
FROM etl_batches b, (VALUES ('FCT_ORDER_ANALYTICS'), ('TGT_SALES')) t(target_table_nm)
