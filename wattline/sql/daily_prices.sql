-- Mean price per area and UTC day with its counts.
SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day,
       COUNT(*) AS price_rows, COUNT(price_eur) AS priced_rows,
       CAST(SUM(price_eur) AS DECIMAL(38, 6)) AS price_sum,
       CAST(SUM(price_eur) AS DOUBLE) / NULLIF(COUNT(price_eur), 0) AS day_avg_price
FROM energy_prices GROUP BY 1, 2
