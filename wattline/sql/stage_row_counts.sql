-- Per run date and dataset: lines, repeats, rejects, first-row winners and new keys.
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
),
base AS (
    SELECT run_date, type, COUNT(*) AS rows, COUNT(*) - COUNT(DISTINCT (path, line_no)) AS repeated_rows
    FROM parsed_points GROUP BY 1, 2
), rej AS (
    SELECT run_date, type, COUNT(DISTINCT (path, line_no)) AS rejected FROM parsed_points
    WHERE (CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END) IS NULL OR position IS NULL OR value IS NULL OR isnan(value) OR isinf(value)
    GROUP BY 1, 2
), won AS (
    SELECT w.run_date, w.type, COUNT(*) AS winners,
           COUNT(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM energy_generation s WHERE w.type = 'generation' AND s.country = w.country
                   AND s.psr_type = w.psr_type AND s.start_time = w.start_time AND s.position = w.position)
             AND NOT EXISTS (
               SELECT 1 FROM energy_prices s WHERE w.type = 'prices' AND s.country = w.country
                   AND s.start_time = w.start_time AND s.position = w.position)) AS new_keys
    FROM w GROUP BY 1, 2
)
SELECT base.run_date, base.type, rows, repeated_rows, COALESCE(rejected, 0) AS rejected,
       COALESCE(winners, 0) AS winners, COALESCE(new_keys, 0) AS new_keys
FROM base LEFT JOIN rej USING (run_date, type) LEFT JOIN won USING (run_date, type)
