-- Failed attempts with the access token removed from the error text.
SELECT response_id, run_date, dataset, country, attempt, status,
       regexp_replace(error, '(securityToken=)[^&\s]*', '\1REDACTED', 'g') AS error_text
FROM fetch_responses WHERE NOT COALESCE(status = 200 AND body IS NOT NULL AND length(body) > 0, false)
