SELECT dimension, count(*) AS checks, 100 * avg(pass_rate) AS avg_pass_pct,
       count(*) FILTER (status <> 'PASS') AS not_passing
FROM dq_results JOIN (SELECT max(run_id) AS run_id FROM dq_runs) USING (run_id)
GROUP BY dimension
