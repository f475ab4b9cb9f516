-- Every landed generation row labelled by the two lookups.
WITH g AS (
    SELECT *, CASE WHEN psr_type IS NULL OR psr_type = '' THEN 'N/A' ELSE psr_type END AS code
    FROM parsed_points WHERE type = 'generation'
)
SELECT g.run_date, g.path, g.line_no, g.country, COALESCE(a.country_name, 'Unknown') AS country_name, g.type,
       a.bidding_zone, g.code AS psr_type, COALESCE(t.generation_type, 'Unknown/Other') AS generation_type,
       g.start_time, g.resolution, g.position, g.value AS quantity_mw
FROM g LEFT JOIN grid_areas a ON g.country = a.country LEFT JOIN production_types t ON g.code = t.psr_type
