SELECT container_no, cycle_no, charge_type, booking_ref, container_type, customer_id, port_code, start_date,
       charge_days, is_open, charge_usd, as_of_date
FROM charges
