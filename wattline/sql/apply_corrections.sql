-- Keys whose last landed valid line is new or differs from the stored measure or resolution.
WITH v AS (
    SELECT type, country,
           CASE WHEN type = 'generation' THEN COALESCE(NULLIF(psr_type, ''), 'N/A') END AS psr_type,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS start_time,
           position, resolution, TRY_CAST(round(value, 6) AS DECIMAL(18, 6)) AS measure, run_date, path, line_no
    FROM parsed_points
    WHERE position IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
), w AS (
    SELECT * FROM v WHERE start_time IS NOT NULL AND measure IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, country, psr_type, start_time, position ORDER BY run_date DESC, path DESC, line_no DESC) = 1
), s AS (
    SELECT type, country, psr_type, start_time, position, quantity_mw AS measure, resolution, id FROM energy_generation
    UNION ALL
    SELECT type, country, NULL, start_time, position, price_eur, resolution, id FROM energy_prices
)
SELECT w.type, w.country, w.psr_type, w.start_time, w.position, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       s.measure AS old_value, w.measure AS new_value, s.resolution AS old_resolution, w.resolution AS new_resolution
FROM w LEFT JOIN s ON w.type = s.type AND w.country = s.country AND w.psr_type IS NOT DISTINCT FROM s.psr_type
     AND w.start_time = s.start_time AND w.position = s.position
WHERE s.id IS NULL OR w.measure IS DISTINCT FROM s.measure OR w.resolution IS DISTINCT FROM s.resolution
