SELECT l.cluster_name, l.data_security_mode, count(DISTINCT t.task_id) AS tasks,
       count(DISTINCT (t.workspace_id, t.run_id)) AS job_runs, count(DISTINCT (t.workspace_id, t.job_id)) AS jobs
FROM tasks_e t JOIN clusters_latest_x l ON l.cluster_id = t.cluster_id
WHERE t.result_state = 'FAILED' AND t.usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
GROUP BY ALL
