SELECT CAST(start_time AS DATE) AS metric_date, CAST(hour(start_time) AS INTEGER) AS metric_hour,
       CASE WHEN driver THEN 'driver' ELSE 'worker' END AS worker_driver,
       count(DISTINCT instance_id) AS num_instances
FROM node_timeline GROUP BY ALL
