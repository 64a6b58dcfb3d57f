SELECT run_id, check_id, run_at, rows_failed, 100 * pass_rate AS pass_pct, status,
       rows_failed - lag(rows_failed) OVER runs AS failed_change,
       lag(status) OVER runs AS previous_status
FROM dq_results JOIN dq_runs USING (run_id)
WINDOW runs AS (PARTITION BY check_id ORDER BY run_id)
