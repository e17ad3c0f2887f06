SELECT * FROM stg_shipments
