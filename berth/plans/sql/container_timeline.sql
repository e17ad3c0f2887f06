SELECT f.event_id, f.event_type, f.event_ts, f.port_code, f.booking_ref, v.owner_type, v.valid_from, v.valid_to
FROM fact f JOIN versions v ON v.container_no = f.container_no AND v.valid_from = f.version_from
WHERE f.container_no = (SELECT min(container_no) FROM (SELECT container_no FROM versions GROUP BY container_no HAVING count(*) > 1))
