-- Energy, solar energy and mean price per area and UTC hour; rows count for the time they cover.
WITH r AS (
    SELECT country, CAST(quantity_mw AS DOUBLE) AS mw, generation_type ILIKE '%solar%' AS solar, NULL::DOUBLE AS eur, start_time, position, resolution
    FROM energy_generation WHERE quantity_mw IS NOT NULL
    UNION ALL
    SELECT country, NULL, NULL, CAST(price_eur AS DOUBLE), start_time, position, resolution FROM energy_prices WHERE price_eur IS NOT NULL
), t AS (
    SELECT *, CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END * 60 AS seconds,
           CAST(epoch(start_time) AS BIGINT) + (position - 1) * seconds AS a FROM r
), h AS (
    SELECT *, unnest(generate_series(CAST(floor(a / 3600) AS BIGINT), CAST(floor((a + seconds - 1) / 3600) AS BIGINT))) AS hour
    FROM t WHERE seconds IS NOT NULL
), c AS (
    SELECT *, (least(a + seconds, (hour + 1) * 3600) - greatest(a, hour * 3600)) / 3600.0 AS share FROM h
)
SELECT country, to_timestamp(hour * 3600) AS hour_start, sum(mw * share) AS generation_mwh,
       sum(mw * share) FILTER (WHERE solar) AS solar_mwh, sum(eur * share) / sum(share) FILTER (WHERE eur IS NOT NULL) AS price_eur
FROM c GROUP BY country, hour
