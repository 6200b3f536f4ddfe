SELECT id, workspace_id, run_id, job_id, job_name, creator_user_name, start_time,
       execution_duration, result_state, state_message, usage_date, usage_ts
FROM runs_e
