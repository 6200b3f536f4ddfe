WITH g AS (
  SELECT date_trunc('hour', start_time) AS metric_date_hour,
         CASE WHEN driver THEN 'driver' ELSE 'worker' END AS worker_driver,
         node_type AS machine_type, count(DISTINCT instance_id) AS num_instances
  FROM node_timeline GROUP BY ALL)
SELECT metric_date_hour, CAST(metric_date_hour AS DATE) AS metric_date,
       CAST(hour(metric_date_hour) AS INTEGER) AS metric_hour, worker_driver, machine_type, num_instances
FROM g WHERE num_instances = (SELECT max(num_instances) FROM g g2 WHERE g2.metric_date_hour = g.metric_date_hour)
