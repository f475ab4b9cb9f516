-- Stored price periods whose rows carry more than one resolution.
SELECT country, start_time, list_sort(list(DISTINCT resolution)) AS resolutions, COUNT(*) AS rows, MAX(position) AS max_position
FROM energy_prices GROUP BY 1, 2 HAVING COUNT(DISTINCT resolution) >= 2
