SELECT port_name, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS total_usd FROM mart GROUP BY port_name
