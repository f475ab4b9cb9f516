-- Latest successful download per stored path.
SELECT path, dataset, run_date, country, response_id, body FROM fetch_responses
WHERE status = 200 AND body IS NOT NULL AND length(body) > 0 AND path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, response_id DESC) = 1
