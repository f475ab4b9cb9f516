-- Requested and saved areas per run date and dataset, and the run's gate.
WITH g AS (
    SELECT run_date, dataset, COUNT(DISTINCT country) AS requested,
           COUNT(DISTINCT country) FILTER (WHERE status = 200 AND body IS NOT NULL AND length(body) > 0) AS saved
    FROM fetch_responses GROUP BY 1, 2
)
SELECT run_date, dataset, requested, saved, saved >= 1 AS ok,
       COUNT(*) FILTER (WHERE saved >= 1 AND dataset IN ('generation', 'prices')) OVER (PARTITION BY run_date) = 2 AS run_ok
FROM g
