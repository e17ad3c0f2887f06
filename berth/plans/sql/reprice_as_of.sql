SELECT c.container_no, c.cycle_no, c.charge_type, c.booking_ref, c.container_type, c.customer_id, c.port_code,
       c.start_date, c.charge_days, c.is_open,
       CAST(sum(greatest(0, least(c.charge_days, coalesce(t.to_day, c.charge_days)) - t.from_day + 1) * t.rate_usd)
            AS DECIMAL(12, 2)) AS charge_usd,
       DATE '2026-04-30' AS as_of_date
FROM (
    SELECT *, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS charge_days
    FROM (
        SELECT container_no, cycle_no, 'DEMURRAGE' AS charge_type, booking_ref, container_type, customer_id, port_code,
               CAST(disc_ts AS DATE) AS start_date, coalesce(CAST(gtot_ts AS DATE), DATE '2026-04-30') AS end_date,
               gtot_ts IS NULL AS is_open
        FROM cycles WHERE exclude_reason IS NULL
        UNION ALL
        SELECT container_no, cycle_no, 'DETENTION', booking_ref, container_type, customer_id, port_code,
               CAST(gtot_ts AS DATE), coalesce(CAST(gtin_ts AS DATE), DATE '2026-04-30'), gtin_ts IS NULL
        FROM cycles WHERE exclude_reason IS NULL AND gtot_ts IS NOT NULL
    ) k
) c
JOIN stg_tariff t ON t.charge_type = c.charge_type AND t.container_type = c.container_type
GROUP BY ALL
