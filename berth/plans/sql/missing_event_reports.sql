, steps AS (SELECT * FROM (VALUES (1, 'LOAD'), (2, 'DISC'), (3, 'GTOT'), (4, 'GTIN')) AS s(step, event_type)),
reported AS (SELECT DISTINCT f.booking_ref, s.step FROM fact f JOIN steps s USING (event_type)),
gaps AS (
    SELECT b.*, s.step, s.event_type, v.departure_ts, v.arrival_ts,
           EXISTS (SELECT 1 FROM reported r WHERE r.booking_ref = b.booking_ref AND r.step > s.step) AS has_later
    FROM stg_shipments b CROSS JOIN steps s LEFT JOIN stg_voyages v ON v.voyage_no = b.voyage_no
    WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.booking_ref = b.booking_ref AND r.step = s.step)
)
SELECT booking_ref, event_type, CASE WHEN has_later THEN 'later event' ELSE 'voyage date' END AS reason,
       CASE WHEN step = 1 THEN origin_port ELSE destination_port END AS port_code, container_no, customer_id, voyage_no
FROM gaps
WHERE has_later OR CAST(CASE step WHEN 1 THEN departure_ts WHEN 2 THEN arrival_ts END AS DATE) <= (SELECT d FROM as_of) - 3
