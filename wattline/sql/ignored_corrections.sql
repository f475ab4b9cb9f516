-- First-row winners whose key is stored with a different measure.
WITH v AS (
    SELECT type, country,
           CASE WHEN type = 'generation' THEN (CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END) END AS psr_type,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS start_time, position, CAST(round(value, 6) AS DECIMAL(18, 6)) AS measure, run_date, path, line_no
    FROM parsed_points
    WHERE position IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
), w AS (
    SELECT * FROM v WHERE start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, country, psr_type, start_time, position ORDER BY run_date, path, line_no) = 1
)
SELECT w.type, w.country, w.psr_type, w.start_time, w.position, s.quantity_mw AS stored_value, w.measure AS offered_value, w.path, w.line_no
FROM w JOIN energy_generation s ON w.type = 'generation' AND w.country = s.country AND w.psr_type = s.psr_type
     AND w.start_time = s.start_time AND w.position = s.position
WHERE w.measure IS DISTINCT FROM s.quantity_mw
UNION ALL
SELECT w.type, w.country, w.psr_type, w.start_time, w.position, s.price_eur, w.measure, w.path, w.line_no
FROM w JOIN energy_prices s ON w.type = 'prices' AND w.country = s.country
     AND w.start_time = s.start_time AND w.position = s.position
WHERE w.measure IS DISTINCT FROM s.price_eur
