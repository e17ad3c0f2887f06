SELECT customer_name,
       CAST(avg(charge_days) FILTER (WHERE charge_type = 'DETENTION' AND is_open = 0) AS DOUBLE) AS avg_closed_detention_days,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DETENTION'), 0) AS DECIMAL(18, 2)) AS detention_usd,
       count(*) FILTER (WHERE charge_type = 'DETENTION' AND is_open = 0) AS closed_detention_cycles,
       count(*) AS charge_cycles
FROM mart GROUP BY customer_name
