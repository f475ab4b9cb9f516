-- First and last load time per table, area and UTC day, with late rows.
WITH r AS (
    SELECT 'energy_generation' AS table_name, country, start_time, ingested_at FROM energy_generation
    UNION ALL
    SELECT 'energy_prices', country, start_time, ingested_at FROM energy_prices
)
SELECT table_name, country, CAST(timezone('UTC', start_time) AS DATE) AS day,
       COUNT(*) AS rows, MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at,
       COUNT(*) FILTER (WHERE timezone('UTC', ingested_at) > CAST(CAST(timezone('UTC', start_time) AS DATE) + 2 AS TIMESTAMP)) AS late_rows
FROM r GROUP BY 1, 2, 3
