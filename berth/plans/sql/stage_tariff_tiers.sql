SELECT * FROM stg_tariff
