-- First loadable generation row per stored key, in run date, path, line order.
WITH g AS (
    SELECT p.*, CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END AS code,
           CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})')
                  AND strftime(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_time, 1, 10)
             THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS ts
    FROM parsed_points p WHERE type = 'generation'
), v AS (
    SELECT g.country, g.code AS psr_type, g.ts AS start_time, g.position,
           COALESCE(a.country_name, 'Unknown') AS country_name, a.bidding_zone,
           COALESCE(t.generation_type, 'Unknown/Other') AS generation_type, g.resolution,
           CAST(round(g.value, 6) AS DECIMAL(18, 6)) AS quantity_mw, g.run_date, g.path, g.line_no
    FROM g LEFT JOIN grid_areas a ON g.country = a.country LEFT JOIN production_types t ON g.code = t.psr_type
    WHERE g.ts IS NOT NULL AND g.position IS NOT NULL AND NOT isnan(g.value) AND NOT isinf(g.value)
)
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY country, psr_type, start_time, position ORDER BY run_date, path, line_no) = 1
