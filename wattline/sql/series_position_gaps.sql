-- Stored generation series with fewer rows than their largest position.
SELECT country, psr_type, start_time, COUNT(*) AS positions, MAX(position) AS max_position,
       CAST(MAX(position) - COUNT(*) AS BIGINT) AS missing
FROM energy_generation GROUP BY 1, 2, 3 HAVING COUNT(*) < MAX(position)
