SELECT result_state, state_message, task_retries, attempt_type, job_run_creator, workspace_id,
       workspace_name, cluster_id, usage_date, job_creator_exec_duration,
       infra_u16 / 1e16 AS day_cluster_est_infra_cost, dbu_u12 / 1e12 AS day_cluster_est_dbu_cost,
       total_u16 / 1e16 AS day_cluster_est_total_cost, day_cluster_task_exec_duration, cluster_name,
       cluster_data_security_mode, cluster_source, cluster_day_exec_duration_mins,
       weighted_u4 / 1e4 AS exec_duration_weighted_cluster_cost
FROM creator_weighted_x
