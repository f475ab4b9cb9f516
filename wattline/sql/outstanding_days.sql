-- Days whose load has not succeeded, between the first and last known run date.
WITH r AS (
    SELECT MIN(run_date) AS a, MAX(run_date) AS b FROM (
        SELECT run_date FROM run_history UNION ALL SELECT run_date FROM fetch_responses)
), d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS run_date FROM r),
p AS (
    SELECT run_date FROM d WHERE run_date NOT IN (
        SELECT run_date FROM run_history WHERE task = 'load' AND state = 'success')
), l AS (
    SELECT run_date, task, state FROM run_history
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY started_at IS NULL DESC, started_at DESC, run_id DESC) = 1
)
SELECT p.run_date, l.task AS last_task, l.state AS last_state,
       p.run_date = MIN(p.run_date) OVER () AS restart_here,
       p.run_date > MIN(p.run_date) OVER () AS blocked
FROM p LEFT JOIN l ON p.run_date = l.run_date
