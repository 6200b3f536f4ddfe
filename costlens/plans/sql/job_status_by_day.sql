SELECT usage_date AS day_date, result_state, count(DISTINCT (workspace_id, job_id)) AS num_jobs
FROM runs_e GROUP BY ALL
