SELECT workspace_id, instance_id, node_type, time_metric_minute,
       CAST(time_metric_minute AS DATE) AS metric_date, CAST(hour(time_metric_minute) AS INTEGER) AS metric_hour,
       CAST(minute(time_metric_minute) AS INTEGER) AS metric_minute, network_received_bytes, network_sent_bytes,
       mem_used_percent, memory_mb_used, cpu_user_percent, cpu_system_percent, cpu_wait_percent,
       cpu_user_cores_used, cpu_system_cores_used, cpu_wait_cores_used, tot_memory_mb, tot_cpu_cores
FROM minute_matrix_x
