SELECT task_id, workspace_id, job_id, job_name, run_id, task_index, task_key, attempt_number,
       attempt_type, cluster_id, start_time, execution_duration, setup_duration, cleanup_duration,
       result_state, state_message, usage_date, usage_ts
FROM tasks_e
