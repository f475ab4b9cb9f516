-- Rank-1 solar hours of each area-day that has prices.
WITH h AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
           CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS hour_of_day,
           CAST(SUM(quantity_mw) AS DECIMAL(38, 6)) AS solar_mw
    FROM energy_generation WHERE generation_type ILIKE '%solar%' GROUP BY 1, 2, 3
), pd AS (
    SELECT DISTINCT country, CAST(timezone('UTC', start_time) AS DATE) AS day FROM energy_prices
), r AS (
    SELECT h.*, RANK() OVER (PARTITION BY h.country, h.day ORDER BY solar_mw DESC NULLS FIRST) AS rk
    FROM h JOIN pd ON h.country = pd.country AND h.day = pd.day
)
SELECT country, day, hour_of_day, solar_mw,
       COUNT(*) OVER (PARTITION BY country, day) AS peak_hours
FROM r WHERE rk = 1
