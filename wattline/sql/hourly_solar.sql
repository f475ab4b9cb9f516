-- Solar sum per area, UTC day and UTC hour of the period start.
SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
       CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS hour_of_day,
       CAST(SUM(quantity_mw) AS DECIMAL(38, 6)) AS solar_mw, COUNT(*) AS rows
FROM energy_generation WHERE generation_type ILIKE '%solar%' GROUP BY 1, 2, 3
