-- Measures more than six median distances from the median of their series within three hours.
WITH t AS (
    SELECT 'generation' AS type, id, country, psr_type, start_time, position, resolution, quantity_mw AS value FROM energy_generation
    UNION ALL
    SELECT 'prices', id, country, '', start_time, position, resolution, price_eur FROM energy_prices
), r AS (
    SELECT type, id, country, psr_type, value, CAST(value * 1000000 AS HUGEINT) AS v, epoch_us(start_time) + (position - 1) * 60000000::BIGINT
           * CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END AS t0
    FROM t WHERE value IS NOT NULL AND resolution IN ('PT15M', 'PT30M', 'PT60M')
), n AS (
    SELECT *, list_sort(list(v) OVER (PARTITION BY type, country, psr_type ORDER BY t0 RANGE BETWEEN 10800000000 PRECEDING AND 10800000000 FOLLOWING)) AS near
    FROM r
), m AS (
    SELECT *, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS m2 FROM n WHERE len(near) >= 5
), d AS (
    SELECT *, list_sort(list_transform(near, lambda x: abs(2 * x - m2))) AS far FROM m
), e AS (
    SELECT *, far[(len(far) + 1) // 2] + far[len(far) // 2 + 1] AS d4 FROM d
)
SELECT type, id, country, make_timestamp(t0) AS point_start, value, m2 / 2e6 AS median_value, d4 / 4e6 AS median_distance
FROM e WHERE 2 * abs(2 * v - m2) > 6 * d4
