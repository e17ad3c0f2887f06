SELECT count(*) FILTER (WHERE container_no = 'UNKNOWN') AS unknown_container,
       count(*) FILTER (WHERE port_code = 'UNKNOWN') AS unknown_port,
       count(*) FILTER (WHERE customer_id = 'UNKNOWN') AS unknown_customer,
       count(*) FILTER (WHERE vessel_id = 'UNKNOWN') AS unknown_vessel
FROM fact
