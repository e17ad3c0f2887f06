SELECT charge_type, count(*) AS charge_rows, count(*) FILTER (WHERE is_open) AS open_rows,
       count(*) FILTER (WHERE charge_usd > 0) AS over_free_rows, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS total_usd,
       CAST(avg(charge_days) AS DOUBLE) AS avg_days, min(charge_days) AS min_days, max(charge_days) AS max_days,
       max(as_of_date) AS as_of_date
FROM charges GROUP BY charge_type
