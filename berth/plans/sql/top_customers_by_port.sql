, totals AS (
    SELECT port_code, customer_name, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS dd_usd, count(*) AS charge_rows
    FROM named_charges WHERE port_code <> 'UNKNOWN' GROUP BY port_code, customer_name
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY port_code ORDER BY dd_usd DESC) AS INTEGER) AS rnk FROM totals)
SELECT r.port_code, p.port_name, r.rnk, r.customer_name, r.dd_usd, r.charge_rows
FROM ranked r LEFT JOIN stg_ports p ON p.port_code = r.port_code
WHERE r.rnk <= 3
