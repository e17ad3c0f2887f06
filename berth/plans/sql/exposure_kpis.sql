SELECT CAST(coalesce(sum(charge_usd), 0) AS DECIMAL(18, 2)) AS total_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DEMURRAGE'), 0) AS DECIMAL(18, 2)) AS demurrage_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE charge_type = 'DETENTION'), 0) AS DECIMAL(18, 2)) AS detention_usd,
       CAST(coalesce(sum(charge_usd) FILTER (WHERE is_open = 1), 0) AS DECIMAL(18, 2)) AS open_exposure_usd,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE over_free_time = 1) AS DOUBLE) / count(*) END
           AS share_over_free_time
FROM mart
