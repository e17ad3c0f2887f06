SELECT charge_type, container_type, segment,
       CAST(coalesce(sum(charge_usd), 0) AS DECIMAL(18, 2)) AS total_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DEMURRAGE'), 0) AS DECIMAL(18, 2)) AS demurrage_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DETENTION'), 0) AS DECIMAL(18, 2)) AS detention_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE is_open = 1), 0) AS DECIMAL(18, 2)) AS open_exposure_usd,
       count(*) AS charge_cycles,
       count(*) FILTER (WHERE over_free_time = 1) AS cycles_over_free_time,
       CAST(count(*) FILTER (WHERE over_free_time = 1) AS DOUBLE) / count(*) AS share_over_free_time,
       CAST(avg(charge_days) FILTER (WHERE charge_type = 'DETENTION' AND is_open = 0) AS DOUBLE) AS avg_closed_detention_days,
       count(*) FILTER (WHERE charge_type = 'DETENTION' AND is_open = 0) AS closed_detention_cycles
FROM mart GROUP BY charge_type, container_type, segment
