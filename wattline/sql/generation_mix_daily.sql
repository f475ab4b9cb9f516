-- Generation per area, UTC day and label with its share of the day total.
WITH l AS (
    SELECT country, CAST(timezone('UTC', start_time) AS DATE) AS day, generation_type,
           CAST(SUM(quantity_mw) AS DECIMAL(38, 6)) AS mw_sum
    FROM energy_generation GROUP BY 1, 2, 3
), t AS (
    SELECT *, CAST(mw_sum * 1000000 AS HUGEINT) AS xu,
           CAST(SUM(mw_sum) OVER (PARTITION BY country, day) * 1000000 AS HUGEINT) AS tu
    FROM l
)
SELECT country, day, generation_type, mw_sum,
       CASE WHEN tu <> 0 THEN CAST(sign(xu) * sign(tu) * ((2 * abs(xu) * 100000 + abs(tu)) // (2 * abs(tu))) AS DOUBLE) / 1000 END AS share_pct
FROM t
