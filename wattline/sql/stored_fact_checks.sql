-- Key and id uniqueness, NULL measures and default labels per fact table.
SELECT 'energy_generation' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT 1 FROM energy_generation GROUP BY country, psr_type, start_time, position HAVING COUNT(*) > 1)) AS duplicate_keys,
       (SELECT COUNT(*) FROM (SELECT 1 FROM energy_generation GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE quantity_mw IS NULL) AS null_measures,
       COUNT(*) FILTER (WHERE country_name = 'Unknown') AS unknown_areas,
       COUNT(*) FILTER (WHERE generation_type = 'Unknown/Other') AS unknown_types
FROM energy_generation
UNION ALL
SELECT 'energy_prices', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT 1 FROM energy_prices GROUP BY country, start_time, position HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM (SELECT 1 FROM energy_prices GROUP BY id HAVING COUNT(*) > 1)),
       COUNT(*) FILTER (WHERE price_eur IS NULL),
       COUNT(*) FILTER (WHERE country_name = 'Unknown'),
       0
FROM energy_prices
