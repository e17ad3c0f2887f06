SELECT * FROM stg_voyages
