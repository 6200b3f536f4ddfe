SELECT usage_date AS run_date, count(DISTINCT (workspace_id, job_id)) AS num_jobs FROM job_duration_x GROUP BY 1
