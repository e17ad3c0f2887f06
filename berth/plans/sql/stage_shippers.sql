SELECT * FROM stg_shippers
