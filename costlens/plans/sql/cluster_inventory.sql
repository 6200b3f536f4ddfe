SELECT cluster_id, cluster_name, kind, data_security_mode, autoscale, spark_version, state, state_message,
       epoch_ms(start_time - (start_time % 1000)) AS start_time, init_scripts
FROM clusters_latest_x
