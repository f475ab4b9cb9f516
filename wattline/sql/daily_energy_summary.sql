-- Daily summary per area and UTC day, from per-day aggregates of each table.
-- Rounding half away from zero on integers: sign(x) * ((2|x| + y) // 2y).
WITH g AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
           SUM(quantity_mw) FILTER (WHERE generation_type ILIKE '%solar%') AS s,
           SUM(quantity_mw) AS t
    FROM energy_generation GROUP BY 1, 2
), p AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
           COUNT(*) AS n, COUNT(price_eur) AS m, SUM(price_eur) AS psum
    FROM energy_prices GROUP BY 1, 2
), j AS (
    SELECT g.country, g.day, s, t, n, m,
           CAST(psum * 1000000 AS HUGEINT) AS pu,
           CAST(s * 1000000 AS HUGEINT) AS su,
           CAST(t * 1000000 AS HUGEINT) AS tu
    FROM g JOIN p ON g.country = p.country AND g.day = p.day
)
SELECT country, day,
       CASE WHEN m > 0 THEN CAST(sign(pu) * ((2 * abs(pu) * 100 + m * 1000000) // (2 * m * 1000000)) AS DOUBLE) / 100 END AS avg_price_eur,
       CAST(round(CAST(s AS DECIMAL(24, 6)) * CAST(n AS DECIMAL(12, 0)), 2) AS DOUBLE) AS total_solar_mw,
       CAST(round(CAST(t AS DECIMAL(24, 6)) * CAST(n AS DECIMAL(12, 0)), 2) AS DOUBLE) AS total_gen_mw,
       CASE WHEN tu <> 0 THEN CAST(sign(su) * sign(tu) * ((2 * abs(su) * 100000 + abs(tu)) // (2 * abs(tu))) AS DOUBLE) / 1000 END AS solar_percentage
FROM j
