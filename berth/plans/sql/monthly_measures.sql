, report_span AS (
    SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo, last_day((SELECT d FROM as_of)) AS hi FROM charges
),
months AS (SELECT DISTINCT year_month FROM calendar, report_span WHERE full_date BETWEEN lo AND hi),
totals AS (SELECT year_month, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS total_usd FROM mart GROUP BY year_month),
series AS (
    SELECT m.year_month, t.total_usd, lag(t.total_usd) OVER (ORDER BY m.year_month) AS previous_month_usd
    FROM months m LEFT JOIN totals t USING (year_month)
)
SELECT year_month, total_usd, previous_month_usd,
       CASE WHEN previous_month_usd <> 0
            THEN CAST(coalesce(total_usd, 0) - previous_month_usd AS DOUBLE) / CAST(previous_month_usd AS DOUBLE)
       END AS mom_change
FROM series
