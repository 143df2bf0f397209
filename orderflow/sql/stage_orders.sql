SELECT * FROM stg_order
