-- Request rows for every recorded run date, both datasets and every area.
WITH r AS (SELECT MIN(run_date) AS a, MAX(run_date) AS b FROM fetch_responses),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS run_date FROM r),
s AS (SELECT * FROM (VALUES ('generation', 'A75', 'A16'), ('prices', 'A44', NULL)) v(dataset, document_type, process_type))
SELECT d.run_date, s.dataset, g.country, s.document_type, s.process_type, g.bidding_zone AS in_domain,
       CASE WHEN s.dataset = 'prices' THEN g.bidding_zone END AS out_domain,
       strftime(d.run_date, '%Y%m%d') || '0000' AS period_start,
       strftime(d.run_date + 1, '%Y%m%d') || '0000' AS period_end
FROM d, s, grid_areas g
