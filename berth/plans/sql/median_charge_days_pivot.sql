SELECT port_code,
       CAST(median(charge_days) FILTER (WHERE charge_type = 'DEMURRAGE') AS DOUBLE) AS demurrage_median,
       CAST(median(charge_days) FILTER (WHERE charge_type = 'DETENTION') AS DOUBLE) AS detention_median
FROM charges GROUP BY port_code
