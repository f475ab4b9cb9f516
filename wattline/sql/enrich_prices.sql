-- Every landed price row labelled by the area lookup.
SELECT p.run_date, p.path, p.line_no, p.country, COALESCE(a.country_name, 'Unknown') AS country_name, p.type,
       a.bidding_zone, p.start_time, p.resolution, p.position, p.value AS price_eur
FROM parsed_points p LEFT JOIN grid_areas a ON p.country = a.country
WHERE p.type = 'prices'
