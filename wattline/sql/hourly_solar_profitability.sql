-- Hourly solar valued at the day's mean price, ranked within the day.
WITH p AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
           COUNT(price_eur) AS m, CAST(SUM(price_eur) * 1000000 AS HUGEINT) AS pu
    FROM energy_prices GROUP BY 1, 2
), h AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
           CAST(hour(timezone('UTC', start_time)) AS BIGINT) AS hour_of_day,
           SUM(quantity_mw) AS solar
    FROM energy_generation WHERE generation_type ILIKE '%solar%' GROUP BY 1, 2, 3
), j AS (
    SELECT h.*, m, pu, CAST(solar * 1000000 AS HUGEINT) * pu AS rx, m * CAST(1000000000000 AS HUGEINT) AS ry
    FROM h JOIN p ON h.country = p.country AND h.day = p.day
)
SELECT country, day, hour_of_day,
       CASE WHEN m > 0 THEN CAST(sign(pu) * ((2 * abs(pu) * 100 + m * 1000000) // (2 * m * 1000000)) AS DOUBLE) / 100 END AS ref_price_eur,
       CAST(round(solar, 2) AS DOUBLE) AS solar_mw,
       CASE WHEN m > 0 THEN CAST(sign(rx) * ((2 * abs(rx) * 100 + ry) // (2 * ry)) AS DOUBLE) / 100 END AS estimated_revenue_eur,
       CAST(RANK() OVER (PARTITION BY country, day ORDER BY solar DESC NULLS FIRST) AS BIGINT) AS solar_peak_rank
FROM j
