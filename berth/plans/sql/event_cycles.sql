SELECT container_no, booking_ref, disc_ts, gtot_ts, gtin_ts, container_type, customer_id, port_code, exclude_reason,
       cycle_no
FROM cycles
