SELECT * FROM stg_ports
