-- Enriched rows per run date and type, and rows whose area has no lookup entry.
SELECT p.run_date, p.type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE a.country IS NULL) AS unknown_area_rows
FROM parsed_points p LEFT JOIN grid_areas a ON p.country = a.country
GROUP BY 1, 2
