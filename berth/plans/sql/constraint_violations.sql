, dup_keys AS (
    SELECT 'stage_ports' AS table_name, sum(n) AS v FROM (SELECT count(*) AS n FROM stg_ports GROUP BY port_code HAVING count(*) > 1)
    UNION ALL SELECT 'stage_shippers', sum(n) FROM (SELECT count(*) AS n FROM stg_shippers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'stage_vessels', sum(n) FROM (SELECT count(*) AS n FROM stg_vessels GROUP BY vessel_id HAVING count(*) > 1)
    UNION ALL SELECT 'stage_containers', sum(n) FROM (SELECT count(*) AS n FROM stg_containers GROUP BY container_no HAVING count(*) > 1)
    UNION ALL SELECT 'stage_container_changes', sum(n)
              FROM (SELECT count(*) AS n FROM stg_changes GROUP BY container_no, effective_date HAVING count(*) > 1)
    UNION ALL SELECT 'stage_voyages', sum(n) FROM (SELECT count(*) AS n FROM stg_voyages GROUP BY voyage_no HAVING count(*) > 1)
    UNION ALL SELECT 'stage_shipments', sum(n) FROM (SELECT count(*) AS n FROM stg_shipments GROUP BY booking_ref HAVING count(*) > 1)
    UNION ALL SELECT 'stage_tariff_tiers', sum(n)
              FROM (SELECT count(*) AS n FROM stg_tariff GROUP BY charge_type, container_type, from_day HAVING count(*) > 1)
)
SELECT table_name, 'duplicate key' AS check_name, CAST(coalesce(v, 0) AS BIGINT) AS violations FROM dup_keys
UNION ALL SELECT 'stage_shipments', 'orphan customer', count(*) FROM stg_shipments c
          WHERE NOT EXISTS (SELECT 1 FROM stg_shippers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'stage_shipments', 'orphan container', count(*) FROM stg_shipments c
          WHERE NOT EXISTS (SELECT 1 FROM stg_containers p WHERE p.container_no = c.container_no)
UNION ALL SELECT 'stage_shipments', 'orphan voyage', count(*) FROM stg_shipments c
          WHERE NOT EXISTS (SELECT 1 FROM stg_voyages p WHERE p.voyage_no = c.voyage_no)
UNION ALL SELECT 'stage_voyages', 'orphan vessel', count(*) FROM stg_voyages c
          WHERE NOT EXISTS (SELECT 1 FROM stg_vessels p WHERE p.vessel_id = c.vessel_id)
UNION ALL SELECT 'stage_container_changes', 'orphan change', count(*) FROM stg_changes c
          WHERE NOT EXISTS (SELECT 1 FROM stg_containers p WHERE p.container_no = c.container_no)
UNION ALL SELECT 'load_dimensions', 'several current versions', count(*)
          FROM (SELECT container_no FROM versions WHERE valid_to IS NULL GROUP BY container_no HAVING count(*) > 1)
UNION ALL SELECT 'load_event_fact', 'duplicate event_id', count(*) - count(DISTINCT event_id) FROM fact
