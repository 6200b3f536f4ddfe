SELECT job_id, job_name, result_state, state_message, task_retries, attempt_type, job_run_creator,
       workspace_id, workspace_name, cluster_id, usage_date, job_runs_exec_duration, cluster_name,
       cluster_data_security_mode, cluster_source, cluster_day_exec_duration_mins,
       weighted_u4 / 1e4 AS exec_duration_weighted_cluster_cost
FROM job_weighted_x
