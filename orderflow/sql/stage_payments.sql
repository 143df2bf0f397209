SELECT * FROM stg_payment
