-- Landed rows whose area or production code has no lookup entry.
WITH c AS (
    SELECT 'area' AS kind, p.country AS code, p.run_date FROM parsed_points p
    WHERE NOT EXISTS (SELECT 1 FROM grid_areas a WHERE a.country = p.country)
    UNION ALL
    SELECT 'production', x.code, x.run_date FROM (
        SELECT CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END AS code, run_date
        FROM parsed_points WHERE type = 'generation') x
    WHERE NOT EXISTS (SELECT 1 FROM production_types t WHERE t.psr_type = x.code)
)
SELECT kind, code, COUNT(*) AS rows, MIN(run_date) AS first_run_date, MAX(run_date) AS last_run_date
FROM c GROUP BY 1, 2
