, monthly AS (
    SELECT port_code, strftime(start_date, '%Y-%m') AS year_month, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS dd_usd
    FROM charges WHERE port_code <> 'UNKNOWN' GROUP BY ALL
),
prev AS (SELECT *, lag(dd_usd) OVER (PARTITION BY port_code ORDER BY year_month) AS prev_month_usd FROM monthly)
SELECT port_code, year_month, dd_usd, prev_month_usd, CAST(dd_usd - prev_month_usd AS DECIMAL(18, 2)) AS change_usd,
       CASE WHEN prev_month_usd <> 0
            THEN CAST(round(CAST(dd_usd - prev_month_usd AS DECIMAL(38, 10)) * 100 / prev_month_usd, 1) AS DECIMAL(10, 1))
       END AS change_pct
FROM prev
