SELECT event_id, container_no, event_type, event_ts, port_code, booking_ref, voyage_no, source_file, line_no,
       received_at, file_date
FROM raw_lines
