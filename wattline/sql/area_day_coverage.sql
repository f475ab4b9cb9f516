-- Area-days present in either fact table and the views that can show them.
WITH g AS (SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS gr,
                  COUNT(*) FILTER (WHERE generation_type ILIKE '%solar%') AS sr
           FROM energy_generation GROUP BY 1, 2),
     p AS (SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, COUNT(*) AS pr FROM energy_prices GROUP BY 1, 2)
SELECT COALESCE(g.country, p.country) AS country, COALESCE(g.day, p.day) AS day,
       COALESCE(gr, 0) AS generation_rows, COALESCE(pr, 0) AS price_rows, COALESCE(sr, 0) AS solar_rows,
       COALESCE(gr, 0) > 0 AND COALESCE(pr, 0) > 0 AS in_daily_views,
       COALESCE(pr, 0) > 0 AND COALESCE(sr, 0) > 0 AS in_hourly_views
FROM g FULL OUTER JOIN p ON g.country = p.country AND g.day = p.day
