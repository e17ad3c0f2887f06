SELECT c.container_no, c.cycle_no, c.charge_type, c.container_type, c.start_date, c.charge_days, c.is_open
FROM clock_days c
WHERE NOT EXISTS (SELECT 1 FROM stg_tariff t WHERE t.charge_type = c.charge_type AND t.container_type = c.container_type)
