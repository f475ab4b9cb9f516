-- Keys seen more than once among loadable landed rows.
WITH v AS (
    SELECT type, country,
           CASE WHEN type = 'generation' THEN (CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END) END AS psr_type,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS start_time, position, CAST(round(value, 6) AS DECIMAL(18, 6)) AS measure, run_date, path, line_no
    FROM parsed_points
    WHERE position IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
), k AS (
    SELECT * FROM v WHERE start_time IS NOT NULL
), w AS (
    SELECT *, row_number() OVER (PARTITION BY type, country, psr_type, start_time, position ORDER BY run_date, path, line_no) AS rn,
           COUNT(*) OVER (PARTITION BY type, country, psr_type, start_time, position) AS copies
    FROM k
), d AS (
    SELECT type, country, psr_type, start_time, position, COUNT(DISTINCT measure) AS distinct_values
    FROM k GROUP BY ALL
)
SELECT w.type, w.country, w.psr_type, w.start_time, w.position, w.copies, d.distinct_values,
       w.measure AS kept_value, w.path AS kept_path, w.line_no AS kept_line_no
FROM w JOIN d ON w.type = d.type AND w.country = d.country AND w.psr_type IS NOT DISTINCT FROM d.psr_type
              AND w.start_time = d.start_time AND w.position = d.position
WHERE w.rn = 1 AND w.copies >= 2
