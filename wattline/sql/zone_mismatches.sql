-- Parsed price zones that differ from the lookup zone.
SELECT p.country, p.bidding_zone AS parsed_zone, a.bidding_zone AS lookup_zone, COUNT(*) AS rows
FROM parsed_points p LEFT JOIN grid_areas a ON p.country = a.country
WHERE p.type = 'prices' AND p.bidding_zone IS DISTINCT FROM a.bidding_zone
GROUP BY 1, 2, 3
