SELECT usage_date, cluster_id, workspace_id, infra_u16 / 1e16 AS day_cluster_est_infra_cost,
       dbu_u12 / 1e12 AS day_cluster_est_dbu_cost, total_u16 / 1e16 AS day_cluster_est_total_cost,
       day_cluster_task_exec_duration, cluster_name, cluster_data_security_mode, cluster_source
FROM cluster_cost_x
