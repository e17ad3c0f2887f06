SELECT customer_name, CAST(round(CAST(sum(charge_days) AS DECIMAL(38, 18)) / count(*), 1) AS DECIMAL(6, 1)) AS avg_detention_days,
       CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS detention_usd, count(*) AS closed_cycles
FROM named_charges WHERE charge_type = 'DETENTION' AND NOT is_open
GROUP BY customer_name
ORDER BY CAST(sum(charge_days) AS DECIMAL(38, 18)) / count(*) DESC, customer_name ASC
LIMIT 10
