SELECT CASE WHEN result_state = 'MAXIMUM_CONCURRENT_RUNS_REACHED' THEN 'MAX CONCURRENT' ELSE result_state END AS result_state,
       count(DISTINCT (workspace_id, run_id)) AS job_runs, count(DISTINCT (workspace_id, job_id)) AS jobs
FROM runs_e WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
GROUP BY 1
