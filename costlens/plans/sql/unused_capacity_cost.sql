WITH cores_x AS (
  SELECT t.cluster_id, CAST(t.start_time AS DATE) AS usage_date, sum(n.core_count) AS core_minutes,
         sum(n.core_count * (t.cpu_user_percent + t.cpu_system_percent) / 100) AS used_core_minutes
  FROM node_timeline t JOIN node_types n USING (node_type)
  WHERE t.cpu_user_percent IS NOT NULL AND t.cpu_system_percent IS NOT NULL
  GROUP BY ALL
)
SELECT c.usage_date, c.cluster_id, c.total_u16 / 1e16 AS est_total_cost, k.core_minutes, k.used_core_minutes,
       CASE WHEN k.core_minutes <> 0 THEN c.total_u16 / 1e16 * (1 - k.used_core_minutes / k.core_minutes) END AS unused_cost
FROM (SELECT usage_date, cluster_id, sum(total_u16) AS total_u16 FROM cost_x WHERE cluster_id IS NOT NULL GROUP BY ALL) c
LEFT JOIN cores_x k ON k.cluster_id = c.cluster_id AND k.usage_date = c.usage_date
