SELECT * FROM stg_vessels
