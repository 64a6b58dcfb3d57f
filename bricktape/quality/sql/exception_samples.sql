SELECT run_id, check_id,
       row_number() OVER (queue ORDER BY record_key, flagged_value NULLS LAST)::INTEGER
           AS sample_no,
       record_key, flagged_value,
       count(*) OVER queue AS total_flagged
FROM dq_exceptions SEMI JOIN dq_runs USING (run_id)
WINDOW queue AS (PARTITION BY run_id, check_id)
QUALIFY sample_no <= 5
