, report_span AS (
    SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo, last_day((SELECT d FROM as_of)) AS hi FROM charges
)
SELECT date_key, full_date, day_of_month, day_name, CAST(is_weekend AS INTEGER) AS is_weekend, month_no, month_name,
       year_month, quarter_no, year_no
FROM calendar, report_span
WHERE full_date BETWEEN lo AND hi
