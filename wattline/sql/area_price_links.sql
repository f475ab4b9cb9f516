-- Correlation of every two areas' hourly prices, the second's taken 0 to 3 hours later.
WITH t AS (
    SELECT country, CAST(price_eur AS DOUBLE) AS eur, CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800 WHEN 'PT60M' THEN 3600 END AS seconds,
           CAST(epoch(start_time) AS BIGINT) + (position - 1) * seconds AS a
    FROM energy_prices WHERE price_eur IS NOT NULL
), c AS (
    SELECT *, unnest(generate_series(CAST(floor(a / 3600) AS BIGINT), CAST(floor((a + seconds - 1) / 3600) AS BIGINT))) AS hour
    FROM t WHERE seconds IS NOT NULL
), p AS (
    SELECT country, hour, sum(eur * share) / sum(share) AS eur
    FROM (SELECT *, (least(a + seconds, (hour + 1) * 3600) - greatest(a, hour * 3600)) / 3600.0 AS share FROM c) GROUP BY ALL
)
SELECT x.country, y.country AS other_country, CAST(lag AS INTEGER) AS lag_hours, count(*) AS hours,
       CASE WHEN min(x.eur) < max(x.eur) AND min(y.eur) < max(y.eur) THEN corr(x.eur, y.eur) END AS correlation
FROM p x, range(4) lags(lag), p y WHERE y.hour = x.hour + lag AND x.country <> y.country GROUP BY ALL
