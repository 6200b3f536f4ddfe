SELECT workspace_name, count(DISTINCT job_id) AS num_jobs FROM job_duration_x GROUP BY 1
