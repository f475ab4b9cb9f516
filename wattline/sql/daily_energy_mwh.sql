-- Duration-weighted daily energy per area and label, dated by each point's own time.
WITH r AS (
    SELECT country, generation_type, quantity_mw, start_time, position,
           CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END AS minutes
    FROM energy_generation
), s AS (
    SELECT country,
           CAST(timezone('UTC', start_time + to_minutes(CAST((position - 1) * minutes AS BIGINT))) AS DATE) AS day,
           generation_type,
           SUM(CAST(quantity_mw * 1000000 AS HUGEINT) * minutes) AS xu, COUNT(*) AS readings
    FROM r WHERE minutes IS NOT NULL AND quantity_mw IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country, day, generation_type,
       CAST(CAST(sign(xu) * ((2 * abs(xu) * 1000000 + 60000000) // 120000000) AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(38, 6)) AS energy_mwh,
       readings
FROM s
