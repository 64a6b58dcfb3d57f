SELECT check_id,
       row_number() OVER (ORDER BY status <> 'FAIL', status <> 'WARN', pass_rate, check_id)::INTEGER
           AS worst_first,
       status, dimension, rows_checked, rows_failed,
       100 * pass_rate AS pass_pct, 100 * threshold AS threshold_pct
FROM dq_results JOIN (SELECT max(run_id) AS run_id FROM dq_runs) USING (run_id)
