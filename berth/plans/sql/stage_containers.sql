SELECT * FROM stg_containers
