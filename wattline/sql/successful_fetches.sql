-- Responses counted as successful downloads.
SELECT response_id, run_date, dataset, country, path, CAST(length(body) AS INTEGER) AS body_chars
FROM fetch_responses WHERE status = 200 AND body IS NOT NULL AND length(body) > 0
