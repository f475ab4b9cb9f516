-- Downloads and distinct bodies per stored path, and the kept response.
SELECT path, COUNT(*) AS downloads, COUNT(DISTINCT body) AS distinct_bodies,
       arg_max(response_id, (requested_at, response_id)) AS kept_response_id,
       COUNT(DISTINCT body) > 1 AS changed
FROM fetch_responses WHERE status = 200 AND body IS NOT NULL AND length(body) > 0 AND path IS NOT NULL GROUP BY 1
