-- Every quarter-hour with a negative price, joined to unbroken spells; all intervals start on quarter-hours.
WITH t AS (
    SELECT country, epoch_us(start_time) // 900000000 AS s, position, price_eur, NULL::DOUBLE AS mw,
           CASE resolution WHEN 'PT15M' THEN 1 WHEN 'PT30M' THEN 2 WHEN 'PT60M' THEN 4 END AS n FROM energy_prices WHERE price_eur < 0
    UNION ALL
    SELECT country, epoch_us(start_time) // 900000000, position, NULL, CAST(quantity_mw AS DOUBLE),
           CASE resolution WHEN 'PT15M' THEN 1 WHEN 'PT30M' THEN 2 WHEN 'PT60M' THEN 4 END
    FROM energy_generation WHERE quantity_mw IS NOT NULL AND generation_type ILIKE '%solar%'
), q AS (
    SELECT country, s + (position - 1) * n + unnest(range(n)) AS q, price_eur, mw FROM t WHERE n IS NOT NULL
), h AS (
    SELECT country, q, min(price_eur) AS price, sum(mw) / 4 AS mwh FROM q GROUP BY ALL HAVING price IS NOT NULL
), i AS (
    SELECT *, q - row_number() OVER (PARTITION BY country ORDER BY q) AS island FROM h
)
SELECT country, make_timestamp(min(q) * 900000000) AS spell_start, make_timestamp((max(q) + 1) * 900000000) AS spell_end,
       count(*) * 15 AS minutes, min(price) AS lowest_price_eur, sum(mwh) AS solar_mwh
FROM i GROUP BY country, island
