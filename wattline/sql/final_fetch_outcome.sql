-- Last outcome and attempt count per run date, dataset and area.
SELECT run_date, dataset, country, COUNT(*) AS attempts,
       arg_max(status, (requested_at, response_id)) AS last_status,
       COALESCE(bool_or(status = 200 AND body IS NOT NULL AND length(body) > 0), false) AS succeeded,
       MIN(requested_at) FILTER (WHERE status = 200 AND body IS NOT NULL AND length(body) > 0) AS first_success_at
FROM fetch_responses GROUP BY 1, 2, 3
