-- Time covered by each stored generation point.
WITH r AS (
    SELECT id, country, psr_type, start_time, position,
           CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END AS minutes
    FROM energy_generation
)
SELECT id, country, psr_type,
       start_time + to_minutes(CAST((position - 1) * minutes AS BIGINT)) AS point_start,
       start_time + to_minutes(CAST(position * minutes AS BIGINT)) AS point_end,
       minutes
FROM r
