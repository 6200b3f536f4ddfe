WITH j AS (SELECT job_id FROM runs_e GROUP BY job_id ORDER BY count(*) DESC, job_id ASC LIMIT 1),
     a AS (SELECT * FROM tasks_e WHERE job_id = (SELECT job_id FROM j) AND attempt_number = 1),
     chosen AS (SELECT DISTINCT workspace_id, run_id FROM a WHERE start_time = (SELECT max(start_time) FROM a))
SELECT t.task_id, t.task_index, t.job_id, t.job_name, t.run_id, t.task_key, t.state_message, t.start_time,
       t.result_state, t.execution_duration / 1000.0 AS duration_secs
FROM tasks_e t JOIN chosen c ON c.workspace_id = t.workspace_id AND c.run_id = t.run_id
WHERE t.job_id = (SELECT job_id FROM j)
