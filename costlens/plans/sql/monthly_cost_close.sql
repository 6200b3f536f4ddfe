WITH split_x AS (
  SELECT CAST(date_trunc('month', c.usage_date) AS DATE) AS usage_month, c.workspace_id, c.total_u16,
         CASE WHEN c.cluster_id IS NULL THEN 'none'
              WHEN c.cluster_id NOT IN (SELECT cluster_id FROM clusters_latest_x) THEN 'unknown'
              WHEN NOT EXISTS (SELECT 1 FROM tasks_e t WHERE t.cluster_id = c.cluster_id AND t.usage_date = c.usage_date)
              THEN 'idle' ELSE 'busy' END AS part
  FROM cost_x c
),
month_x AS (
  SELECT usage_month, workspace_id, sum(total_u16) AS total,
         coalesce(sum(total_u16) FILTER (WHERE part = 'none'), 0) AS none,
         coalesce(sum(total_u16) FILTER (WHERE part = 'unknown'), 0) AS unknown,
         coalesce(sum(total_u16) FILTER (WHERE part = 'idle'), 0) AS idle
  FROM split_x GROUP BY ALL
),
charged_x AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, workspace_id, sum(total_u4) AS charged
  FROM run_weighted_x GROUP BY ALL
)
SELECT m.usage_month, m.workspace_id, m.total / 1e16 AS total_cost, m.none / 1e16 AS no_cluster_cost,
       m.unknown / 1e16 AS unknown_cluster_cost, m.idle / 1e16 AS idle_cluster_cost,
       coalesce(c.charged, 0) / 1e4 AS charged_cost,
       (m.total - m.none - m.unknown - m.idle - coalesce(c.charged, 0) * CAST(1000000000000 AS HUGEINT)) / 1e16 AS uncharged_cost
FROM month_x m LEFT JOIN charged_x c ON c.usage_month = m.usage_month AND c.workspace_id = m.workspace_id
