-- Warehouse layers over the source tables, one common table expression each.
-- Landed lines of properly named files, earliest delivery per path, exact copies collapsed.
named AS (
    SELECT *,
           try_cast(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                   '^events_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS file_date
    FROM terminal_events
),
first_delivery AS (
    SELECT source_file, min(received_at) AS received_at FROM named WHERE file_date IS NOT NULL GROUP BY source_file
),
raw_lines AS (
    SELECT DISTINCT ON (n.source_file, n.received_at, n.line_no) n.*
    FROM named n JOIN first_delivery f ON f.source_file = n.source_file AND f.received_at = n.received_at
    WHERE n.file_date IS NOT NULL
),
norm AS (
    SELECT r.*,
           nullif(upper(trim(event_id, ' ')), '') AS n_event_id,
           nullif(upper(trim(container_no, ' ')), '') AS n_container_no,
           nullif(upper(trim(event_type, ' ')), '') AS n_event_type,
           nullif(upper(trim(port_code, ' ')), '') AS n_port_code,
           nullif(upper(trim(booking_ref, ' ')), '') AS n_booking_ref,
           nullif(upper(trim(voyage_no, ' ')), '') AS n_voyage_no,
           CASE WHEN regexp_matches(trim(event_ts, ' '),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                THEN try_strptime(trim(event_ts, ' '), '%Y-%m-%d %H:%M:%S') END AS n_event_ts
    FROM raw_lines r
),
classified AS (
    SELECT *,
           CASE
               WHEN n_event_id IS NULL OR n_container_no IS NULL THEN 'missing key'
               WHEN n_event_ts IS NULL THEN 'invalid timestamp'
               WHEN n_event_type IS NULL OR n_event_type NOT IN ('LOAD', 'DISC', 'GTOT', 'GTIN') THEN 'invalid event type'
               WHEN row_number() OVER (PARTITION BY n_event_id ORDER BY file_date, source_file, line_no) > 1
                   THEN 'duplicate in batch'
           END AS reject_reason
    FROM norm
),
staged AS (
    SELECT n_event_id AS event_id, n_container_no AS container_no, n_event_type AS event_type,
           n_event_ts AS event_ts, n_port_code AS port_code, n_booking_ref AS booking_ref, n_voyage_no AS voyage_no,
           source_file, line_no
    FROM classified WHERE reject_reason IS NULL
),
rejected AS (
    SELECT event_id, container_no, event_type, event_ts, port_code, booking_ref, voyage_no, source_file, line_no,
           reject_reason
    FROM classified WHERE reject_reason IS NOT NULL
),
stg_ports AS (
    SELECT upper(trim(port_code, ' ')) AS port_code, trim(port_name, ' ') AS port_name, upper(trim(country, ' ')) AS country
    FROM ports
),
stg_shippers AS (
    SELECT upper(trim(customer_id, ' ')) AS customer_id, trim(customer_name, ' ') AS customer_name,
           trim(segment, ' ') AS segment
    FROM shippers
),
stg_vessels AS (
    SELECT upper(trim(vessel_id, ' ')) AS vessel_id, trim(vessel_name, ' ') AS vessel_name, trim(imo_no, ' ') AS imo_no
    FROM vessels
),
stg_containers AS (
    SELECT upper(trim(container_no, ' ')) AS container_no, upper(trim(container_type, ' ')) AS container_type,
           upper(trim(owner_type, ' ')) AS owner_type, CAST(trim(effective_date, ' ') AS DATE) AS effective_date
    FROM containers
),
stg_changes AS (
    SELECT upper(trim(container_no, ' ')) AS container_no, upper(trim(container_type, ' ')) AS container_type,
           upper(trim(owner_type, ' ')) AS owner_type, CAST(trim(effective_date, ' ') AS DATE) AS effective_date
    FROM container_changes
),
stg_voyages AS (
    SELECT upper(trim(voyage_no, ' ')) AS voyage_no, upper(trim(vessel_id, ' ')) AS vessel_id,
           upper(trim(origin_port, ' ')) AS origin_port, upper(trim(destination_port, ' ')) AS destination_port,
           CAST(strptime(trim(departure_ts, ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS departure_ts,
           CAST(strptime(trim(arrival_ts, ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS arrival_ts
    FROM voyages
),
stg_shipments AS (
    SELECT upper(trim(booking_ref, ' ')) AS booking_ref, upper(trim(customer_id, ' ')) AS customer_id,
           upper(trim(container_no, ' ')) AS container_no, upper(trim(voyage_no, ' ')) AS voyage_no,
           upper(trim(origin_port, ' ')) AS origin_port, upper(trim(destination_port, ' ')) AS destination_port
    FROM shipments
),
stg_tariff AS (
    SELECT upper(trim(charge_type, ' ')) AS charge_type, upper(trim(container_type, ' ')) AS container_type,
           CAST(trim(from_day, ' ') AS INTEGER) AS from_day,
           CASE WHEN regexp_matches(trim(to_day, ' '), '^[+-]?[0-9]+$') THEN try_cast(trim(to_day, ' ') AS INTEGER) END AS to_day,
           CAST(trim(rate_usd, ' ') AS DECIMAL(10, 2)) AS rate_usd
    FROM tariff_tiers
),
-- Container history, applying each container's changes one at a time in date order.
chg AS (
    SELECT c.container_no, c.container_type, c.owner_type, c.effective_date AS d,
           row_number() OVER (PARTITION BY c.container_no ORDER BY c.effective_date) AS i
    FROM stg_changes c
    WHERE c.container_no IN (SELECT container_no FROM stg_containers)
),
walk AS (
    SELECT container_no, 0 AS i, container_type AS ctype, owner_type AS cowner, effective_date AS cfrom, TRUE AS opened
    FROM stg_containers
    UNION ALL
    SELECT w.container_no, c.i,
           CASE WHEN c.d > w.cfrom AND (c.container_type <> w.ctype OR c.owner_type <> w.cowner) THEN c.container_type ELSE w.ctype END,
           CASE WHEN c.d > w.cfrom AND (c.container_type <> w.ctype OR c.owner_type <> w.cowner) THEN c.owner_type ELSE w.cowner END,
           CASE WHEN c.d > w.cfrom AND (c.container_type <> w.ctype OR c.owner_type <> w.cowner) THEN c.d ELSE w.cfrom END,
           c.d > w.cfrom AND (c.container_type <> w.ctype OR c.owner_type <> w.cowner)
    FROM walk w JOIN chg c ON c.container_no = w.container_no AND c.i = w.i + 1
),
versions AS (
    SELECT container_no, ctype AS container_type, cowner AS owner_type, cfrom AS valid_from,
           lead(cfrom) OVER (PARTITION BY container_no ORDER BY cfrom) AS valid_to
    FROM walk WHERE opened
),
fact AS (
    SELECT s.event_id,
           CASE WHEN v.container_no IS NULL THEN 'UNKNOWN' ELSE s.container_no END AS container_no,
           v.valid_from AS version_from,
           CASE WHEN p.port_code IS NULL THEN 'UNKNOWN' ELSE s.port_code END AS port_code,
           coalesce(sh.customer_id, 'UNKNOWN') AS customer_id,
           coalesce(vv.vessel_id, 'UNKNOWN') AS vessel_id,
           CAST(year(s.event_ts) * 10000 + month(s.event_ts) * 100 + day(s.event_ts) AS INTEGER) AS date_key,
           s.event_type, s.event_ts, s.booking_ref, s.voyage_no
    FROM staged s
    LEFT JOIN versions v ON v.container_no = s.container_no AND v.valid_from <= CAST(s.event_ts AS DATE)
                        AND (v.valid_to IS NULL OR CAST(s.event_ts AS DATE) < v.valid_to)
    LEFT JOIN stg_ports p ON p.port_code = s.port_code
    LEFT JOIN (SELECT b.booking_ref, b.customer_id FROM stg_shipments b JOIN stg_shippers c ON c.customer_id = b.customer_id) sh
           ON sh.booking_ref = s.booking_ref
    LEFT JOIN (SELECT y.voyage_no, y.vessel_id FROM stg_voyages y JOIN stg_vessels x ON x.vessel_id = y.vessel_id) vv
           ON vv.voyage_no = s.voyage_no
),
cyc_events AS (
    SELECT * FROM fact WHERE container_no <> 'UNKNOWN' AND event_type IN ('DISC', 'GTOT', 'GTIN')
),
cyc_base AS (
    SELECT container_no, booking_ref,
           min(CASE WHEN event_type = 'DISC' THEN event_ts END) AS disc_ts,
           min(CASE WHEN event_type = 'GTOT' THEN event_ts END) AS gtot_ts,
           min(CASE WHEN event_type = 'GTIN' THEN event_ts END) AS gtin_ts
    FROM cyc_events GROUP BY container_no, booking_ref
),
first_disc AS (
    SELECT * FROM (
        SELECT container_no, booking_ref, version_from, customer_id, port_code,
               row_number() OVER (PARTITION BY container_no, booking_ref ORDER BY event_ts, event_id) AS rn
        FROM cyc_events WHERE event_type = 'DISC'
    ) WHERE rn = 1
),
cycles_labelled AS (
    SELECT b.container_no, b.booking_ref, b.disc_ts, b.gtot_ts, b.gtin_ts, v.container_type, d.customer_id, d.port_code,
           d.version_from,
           CASE WHEN b.disc_ts IS NULL THEN 'no DISC event'
                WHEN b.gtot_ts < b.disc_ts OR b.gtin_ts < b.gtot_ts OR (b.gtin_ts IS NOT NULL AND b.gtot_ts IS NULL)
                    THEN 'sequence error' END AS exclude_reason
    FROM cyc_base b
    LEFT JOIN first_disc d ON d.container_no = b.container_no AND d.booking_ref IS NOT DISTINCT FROM b.booking_ref
    LEFT JOIN versions v ON v.container_no = d.container_no AND v.valid_from = d.version_from
),
cycles AS (
    SELECT *,
           CASE WHEN exclude_reason IS NULL THEN CAST(row_number() OVER (
               PARTITION BY container_no, exclude_reason IS NULL ORDER BY disc_ts, booking_ref ASC NULLS FIRST) AS INTEGER)
           END AS cycle_no
    FROM cycles_labelled
),
as_of AS (
    SELECT max(CAST(event_ts AS DATE)) AS d FROM fact
),
-- Calendar: the warehouse years 2025-2027 widened to every staged event date.
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(day(d) AS INTEGER) AS day_of_month,
           dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
           CAST(month(d) AS INTEGER) AS month_no, monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month,
           CAST(quarter(d) AS INTEGER) AS quarter_no, CAST(year(d) AS INTEGER) AS year_no
    FROM (
        SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
        FROM (SELECT least(DATE '2025-01-01', min(CAST(event_ts AS DATE))) AS lo,
                     greatest(DATE '2027-12-31', max(CAST(event_ts AS DATE))) AS hi FROM staged) b
    ) g
),
clocks AS (
    SELECT container_no, cycle_no, 'DEMURRAGE' AS charge_type, booking_ref, container_type, customer_id, port_code,
           version_from, CAST(disc_ts AS DATE) AS start_date,
           coalesce(CAST(gtot_ts AS DATE), (SELECT d FROM as_of)) AS end_date, gtot_ts IS NULL AS is_open
    FROM cycles WHERE exclude_reason IS NULL
    UNION ALL
    SELECT container_no, cycle_no, 'DETENTION', booking_ref, container_type, customer_id, port_code,
           version_from, CAST(gtot_ts AS DATE), coalesce(CAST(gtin_ts AS DATE), (SELECT d FROM as_of)), gtin_ts IS NULL
    FROM cycles WHERE exclude_reason IS NULL AND gtot_ts IS NOT NULL
),
clock_days AS (
    SELECT *, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS charge_days FROM clocks
),
charges AS (
    SELECT c.container_no, c.cycle_no, c.charge_type, c.booking_ref, c.container_type, c.customer_id, c.port_code,
           c.start_date, c.charge_days, c.is_open,
           CAST(sum(greatest(0, least(c.charge_days, coalesce(t.to_day, c.charge_days)) - t.from_day + 1) * t.rate_usd)
                AS DECIMAL(12, 2)) AS charge_usd,
           (SELECT d FROM as_of) AS as_of_date, c.version_from
    FROM clock_days c JOIN stg_tariff t ON t.charge_type = c.charge_type AND t.container_type = c.container_type
    GROUP BY ALL
),
named_charges AS (
    SELECT c.*, coalesce(s.customer_name, 'Unknown') AS customer_name
    FROM charges c LEFT JOIN stg_shippers s ON s.customer_id = c.customer_id
),
mart AS (
    SELECT c.container_no, c.booking_ref, c.cycle_no, c.charge_type, v.container_type, v.owner_type,
           CASE WHEN s.customer_id IS NULL THEN 'UNKNOWN' ELSE c.customer_id END AS customer_id,
           coalesce(s.customer_name, 'Unknown') AS customer_name, coalesce(s.segment, 'Unknown') AS segment,
           CASE WHEN p.port_code IS NULL THEN 'UNKNOWN' ELSE c.port_code END AS port_code,
           coalesce(p.port_name, 'Unknown') AS port_name, coalesce(p.country, 'XX') AS country,
           c.start_date, strftime(c.start_date, '%Y-%m') AS year_month, c.charge_days, c.charge_usd,
           CAST(c.is_open AS INTEGER) AS is_open, CASE WHEN c.charge_usd > 0 THEN 1 ELSE 0 END AS over_free_time,
           c.as_of_date
    FROM charges c
    LEFT JOIN versions v ON v.container_no = c.container_no AND v.valid_from = c.version_from
    LEFT JOIN stg_shippers s ON s.customer_id = c.customer_id
    LEFT JOIN stg_ports p ON p.port_code = c.port_code
),
quarantine AS (
    SELECT container_no, booking_ref,
           CASE WHEN disc_ts IS NULL THEN 'no DISC event'
                WHEN gtot_ts < disc_ts THEN 'GTOT before DISC'
                WHEN gtin_ts < gtot_ts THEN 'GTIN before GTOT'
                WHEN gtin_ts IS NOT NULL AND gtot_ts IS NULL THEN 'GTIN without GTOT' END AS issue,
           disc_ts, gtot_ts, gtin_ts
    FROM cycles
    WHERE exclude_reason IS NOT NULL
)
