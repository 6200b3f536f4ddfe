SELECT t.task_id, t.task_index, t.job_id, t.job_name, t.run_id, t.task_key, t.state_message, t.start_time
FROM tasks_e t
WHERE (t.workspace_id, t.run_id) IN (
  SELECT (workspace_id, run_id) FROM runs_e WHERE job_id = (
    SELECT job_id FROM runs_e GROUP BY job_id ORDER BY count(*) DESC, job_id ASC LIMIT 1))
