-- The price of the same area that was loaded last before each reading.
WITH p AS (
    SELECT country, ingested_at, max(id) AS id FROM energy_prices WHERE price_eur IS NOT NULL GROUP BY ALL
)
SELECT g.id, g.country, g.ingested_at, p.id AS price_id, e.start_time AS price_start_time, e.price_eur, p.ingested_at AS price_ingested_at
FROM energy_generation g
ASOF LEFT JOIN p ON g.country = p.country AND g.ingested_at > p.ingested_at
LEFT JOIN energy_prices e ON e.id = p.id
