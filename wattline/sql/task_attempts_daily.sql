-- Attempts, final state and last duration per run date and task.
WITH l AS (
    SELECT run_date, task, state, started_at, ended_at FROM run_history
    QUALIFY row_number() OVER (PARTITION BY run_date, task ORDER BY try_number DESC, run_id DESC) = 1
), a AS (
    SELECT run_date, task, COUNT(*) FILTER (WHERE try_number >= 1) AS attempts FROM run_history GROUP BY 1, 2
)
SELECT a.run_date, a.task, attempts, state AS final_state,
       CAST((epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS BIGINT) AS seconds,
       attempts > 1 AS retried
FROM a JOIN l ON a.run_date = l.run_date AND a.task = l.task
