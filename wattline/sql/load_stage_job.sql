-- Load of every landed line: lines, rejected lines, first-row winners and new keys per type.
WITH v AS (
    SELECT type, country,
           CASE WHEN type = 'generation' THEN (CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END) END AS psr_type,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS start_time, position, value, run_date, path, line_no
    FROM parsed_points
), w AS (
    SELECT * FROM v WHERE start_time IS NOT NULL AND position IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
    QUALIFY row_number() OVER (PARTITION BY type, country, psr_type, start_time, position ORDER BY run_date, path, line_no) = 1
), won AS (
    SELECT type, COUNT(*) AS offered,
           COUNT(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM energy_generation s WHERE w.type = 'generation' AND s.country = w.country
                   AND s.psr_type = w.psr_type AND s.start_time = w.start_time AND s.position = w.position)
             AND NOT EXISTS (
               SELECT 1 FROM energy_prices s WHERE w.type = 'prices' AND s.country = w.country
                   AND s.start_time = w.start_time AND s.position = w.position)) AS inserted
    FROM w GROUP BY 1
), lines AS (
    SELECT type, COUNT(*) AS lines, COUNT(*) FILTER (WHERE bad) AS rejected FROM (
        SELECT type, path, line_no, bool_or(start_time IS NULL OR position IS NULL OR value IS NULL OR isnan(value) OR isinf(value)) AS bad
        FROM v GROUP BY 1, 2, 3)
    GROUP BY 1
)
SELECT lines.type, lines, rejected, COALESCE(offered, 0) AS offered, COALESCE(inserted, 0) AS inserted
FROM lines LEFT JOIN won USING (type)
