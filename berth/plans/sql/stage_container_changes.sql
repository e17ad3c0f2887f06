SELECT * FROM stg_changes
