WITH setup_x AS (
  SELECT cluster_id, change_time, dbr_version, worker_node_type, data_security_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, change_time ORDER BY dbr_version DESC NULLS LAST,
             worker_node_type DESC NULLS LAST, data_security_mode DESC NULLS LAST) AS rn
    FROM cluster_history) WHERE rn = 1
)
SELECT CAST(date_trunc('month', c.usage_date) AS DATE) AS usage_month, s.cluster_id IS NOT NULL AS setup_known,
       s.dbr_version, s.worker_node_type, s.data_security_mode, count(DISTINCT c.cluster_id) AS clusters,
       sum(c.dbu_u12) / 1e12 AS est_dbu_cost, sum(c.total_u16) / 1e16 AS est_total_cost
FROM (SELECT * FROM cost_x WHERE cluster_id IS NOT NULL) c
ASOF LEFT JOIN setup_x s ON s.cluster_id = c.cluster_id AND s.change_time <= c.usage_start_time
GROUP BY ALL
