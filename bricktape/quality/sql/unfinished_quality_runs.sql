SELECT run_id,
       (SELECT count(*) FROM dq_results WHERE run_id = stopped.run_id) AS result_rows,
       (SELECT count(*) FROM dq_exceptions WHERE run_id = stopped.run_id) AS exception_rows,
       NOT EXISTS (SELECT * FROM dq_runs WHERE run_id > stopped.run_id) AS after_latest
FROM (
    (SELECT run_id FROM dq_results UNION SELECT run_id FROM dq_exceptions)
    EXCEPT SELECT run_id FROM dq_runs
) AS stopped
