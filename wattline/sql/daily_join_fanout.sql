-- Rows paired per area-day by the published daily views.
WITH g AS (SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS generation_rows FROM energy_generation GROUP BY 1, 2),
     p AS (SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS price_rows FROM energy_prices GROUP BY 1, 2)
SELECT g.country, g.day, generation_rows, price_rows,
       generation_rows * price_rows AS paired_rows, price_rows AS inflation
FROM g JOIN p ON g.country = p.country AND g.day = p.day
