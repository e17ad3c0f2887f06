, ev AS (SELECT * FROM fact WHERE container_no <> 'UNKNOWN' AND booking_ref IS NOT NULL)
SELECT count(*) AS disc_with_earlier_gtot FROM ev d
WHERE d.event_type = 'DISC' AND EXISTS (
    SELECT 1 FROM ev g WHERE g.event_type = 'GTOT' AND g.container_no = d.container_no
      AND g.version_from = d.version_from AND g.booking_ref = d.booking_ref AND g.event_ts < d.event_ts)
