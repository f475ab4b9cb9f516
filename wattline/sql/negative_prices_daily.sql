-- Negative prices per area and UTC day, with their share of priced rows.
WITH d AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS price_rows,
           COUNT(price_eur) AS m, COUNT(*) FILTER (WHERE price_eur < 0) AS negative_rows, MIN(price_eur) AS min_price_eur
    FROM energy_prices GROUP BY 1, 2
)
SELECT country, day, price_rows, negative_rows, min_price_eur,
       CASE WHEN m > 0 THEN CAST((2 * negative_rows * 100000 + m) // (2 * m) AS DOUBLE) / 1000 END AS negative_share_pct
FROM d
