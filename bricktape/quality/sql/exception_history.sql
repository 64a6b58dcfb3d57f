SELECT check_id, record_key,
       count(DISTINCT run_id) AS runs_flagged,
       min(run_id) AS first_run_id,
       max(run_id) AS last_run_id,
       CASE WHEN bool_or(age = 1) AND bool_or(age = 2) THEN 'persisting'
            WHEN bool_or(age = 1) THEN 'new'
            WHEN bool_or(age = 2) THEN 'resolved'
            ELSE 'closed' END AS state
FROM dq_exceptions
JOIN (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM dq_runs) USING (run_id)
GROUP BY check_id, record_key
