-- Generation series by time of each reading; gaps of up to two hours lie on a straight line.
WITH t AS (
    SELECT *, CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT30M' THEN 30 WHEN 'PT60M' THEN 60 END AS minutes FROM energy_generation
), r AS (
    SELECT country, psr_type, resolution, minutes, epoch_us(start_time) + (position - 1) * minutes * 60000000::BIGINT AS t0,
           arg_min(CAST(quantity_mw AS DOUBLE), id) AS mw
    FROM t WHERE minutes IS NOT NULL AND quantity_mw IS NOT NULL GROUP BY ALL
), n AS (
    SELECT *, lead(t0) OVER w - t0 AS gap, lead(mw) OVER w AS next_mw FROM r WINDOW w AS (PARTITION BY country, psr_type, resolution ORDER BY t0)
), g AS (
    SELECT *, unnest(range(1, 9)) AS k FROM n
)
SELECT country, psr_type, resolution, make_timestamp(t0) AS point_start, mw AS quantity_mw, false AS filled FROM r
UNION ALL
SELECT country, psr_type, resolution, make_timestamp(t0 + k * minutes * 60000000::BIGINT), mw + (next_mw - mw) * k * minutes * 60000000::BIGINT / gap, true
FROM g WHERE k * minutes * 60000000::BIGINT < gap AND gap <= (120 // minutes + 1) * minutes * 60000000::BIGINT
