SELECT * FROM dq_runs QUALIFY run_id = max(run_id) OVER ()
