SELECT run_id, job_id, job_name, result_state, state_message, job_run_creator, workspace_id,
       workspace_name, cluster_id, usage_date, task_retries, attempt_type, job_run_exec_duration,
       infra_u16 / 1e16 AS day_cluster_est_infra_cost, dbu_u12 / 1e12 AS day_cluster_est_dbu_cost,
       total_u16 / 1e16 AS day_cluster_est_total_cost, day_cluster_task_exec_duration, cluster_name,
       cluster_data_security_mode, cluster_source, cluster_day_exec_duration_mins,
       infra_u4 / 1e4 AS infra_cost, dbu_u4 / 1e4 AS dbu_cost, total_u4 / 1e4 AS total_cost,
       total_u4 / 1e4 AS exec_duration_weighted_cluster_cost
FROM run_weighted_x
