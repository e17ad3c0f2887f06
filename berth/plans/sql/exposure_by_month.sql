SELECT year_month,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DEMURRAGE'), 0) AS DECIMAL(18, 2)) AS demurrage_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DETENTION'), 0) AS DECIMAL(18, 2)) AS detention_usd,
       CAST(coalesce(sum(charge_usd), 0) AS DECIMAL(18, 2)) AS total_usd
FROM mart GROUP BY year_month
